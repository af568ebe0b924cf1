SELECT doc_id, text FROM documents
