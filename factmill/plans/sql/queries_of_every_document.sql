SELECT DISTINCT query, doc_id FROM queries, passages
