-- uses: variable_texts as queries, query_scores
SELECT query.variable, query.query_ord, doc_id, chunk_id, score, n_shared FROM query_scores
