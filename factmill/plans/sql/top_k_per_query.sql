-- Each variable query's five best passages in each document.
-- uses: cosine_scores
SELECT doc_id, variable, query_ord,
       row_number() OVER (PARTITION BY doc_id, variable, query_ord
                          ORDER BY round(score, 6) DESC, chunk_id)::INT AS rank,
       chunk_id, score
FROM cosine_scores QUALIFY rank <= 5
