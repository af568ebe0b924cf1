-- uses: retrieve_variable_hits, report_heads
SELECT doc_id, variable, count(score)::INT AS n_hits,
       coalesce(max(score) FILTER (merged_rank = 1), 0) AS top_score
FROM (SELECT DISTINCT doc_id, variable FROM report_heads, variable_queries)
LEFT JOIN retrieve_variable_hits USING (doc_id, variable) GROUP BY ALL
