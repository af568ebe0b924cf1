SELECT doc_id, chunk_id, cik, year, text FROM passages
