-- uses: top_k_per_query
SELECT doc_id, variable,
       row_number() OVER (PARTITION BY doc_id, variable
                          ORDER BY round(score, 6) DESC, query_ord, chunk_id)::INT AS merged_rank,
       chunk_id, query_ord, score
FROM (SELECT DISTINCT ON (doc_id, variable, chunk_id) * FROM top_k_per_query ORDER BY query_ord)
QUALIFY merged_rank <= 10
