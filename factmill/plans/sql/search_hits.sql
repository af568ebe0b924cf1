-- uses: query_scores
SELECT query AS search_id,
       row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, doc_id, chunk_id)::INT
           AS rank,
       doc_id, chunk_id, score
FROM query_scores s JOIN queries q USING (query)
WHERE q.year IS NULL OR q.year = s.year
QUALIFY rank <= top_k
