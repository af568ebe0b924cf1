-- uses: chunk_documents
SELECT doc_id, chunk_id, NULL::INT AS year, text FROM chunk_documents
