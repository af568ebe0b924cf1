-- uses: plain_texts as texts, text_chunks
SELECT doc_id, chunk_id, text, char_start FROM text_chunks
