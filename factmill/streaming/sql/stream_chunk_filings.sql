-- uses: usable_documents as texts, text_chunks
SELECT doc_id, chunk_id, entity, doc_year, text, char_start
FROM text_chunks JOIN filing_identities USING (doc_id)
