-- uses: build_chunk_table
SELECT doc_id, chunk_id, text FROM main.passages
UNION ALL
SELECT doc_id, chunk_id, text FROM build_chunk_table ANTI JOIN main.passages USING (doc_id)
