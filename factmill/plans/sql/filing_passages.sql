-- uses: build_chunk_table
SELECT doc_id, chunk_id, entity AS cik, doc_year AS year, text FROM build_chunk_table
