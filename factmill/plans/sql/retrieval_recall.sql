-- uses: cited_passages, retrieve_variable_hits
WITH cases AS (
    SELECT doc_id, variable, k, count(*) AS n_relevant,
           count(*) FILTER (merged_rank <= k) AS n_found,
           min(merged_rank) FILTER (merged_rank <= k) AS first_rank
    FROM cited_passages LEFT JOIN retrieve_variable_hits USING (doc_id, variable, chunk_id),
         (VALUES (1), (2), (5), (10)) AS depths (k)
    WHERE variable IN (SELECT variable FROM variable_queries) GROUP BY ALL
)
SELECT variable, k, count(*) AS n_cases, avg((n_found > 0)::INT) AS hit_rate,
       avg(n_found / n_relevant) AS mean_recall,
       avg(coalesce(1 / first_rank, 0)) AS mean_reciprocal_rank
FROM cases GROUP BY ALL
