-- uses: retrieve_variable_hits
WITH returned AS (
    SELECT doc_id, variable, query_ord, merged_rank,
           count(*) OVER (PARTITION BY doc_id, variable, chunk_id) AS n_finders
    FROM top_k_per_query
    LEFT JOIN retrieve_variable_hits USING (doc_id, variable, query_ord, chunk_id)
)
SELECT variable, query_ord, count(DISTINCT doc_id) AS n_docs, count(doc_id) AS n_returned,
       count(*) FILTER (n_finders = 1) AS n_exclusive, count(merged_rank) AS n_kept,
       count(*) FILTER (merged_rank <= 2) AS n_in_context
FROM variable_queries LEFT JOIN returned USING (variable, query_ord) GROUP BY ALL
