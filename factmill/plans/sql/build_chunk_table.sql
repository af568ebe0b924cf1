-- uses: first_documents as texts, text_chunks
SELECT doc_id, chunk_id, entity, doc_year, text, char_start
FROM text_chunks JOIN first_filing USING (doc_id)
