-- uses: search_texts as queries, search_hits
SELECT search_hits.*, year, text FROM search_hits JOIN passages USING (doc_id, chunk_id)
