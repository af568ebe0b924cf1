-- uses: question_texts as queries, query_scores
SELECT query AS question_id, doc_id, count(s.score) AS n_hits,
       first(s.chunk_id ORDER BY round(s.score, 6) DESC, s.chunk_id) AS chunk_id,
       coalesce(first(s.score ORDER BY round(s.score, 6) DESC, s.chunk_id), 0) AS score
FROM queries LEFT JOIN query_scores s USING (query, doc_id) GROUP BY query, doc_id
