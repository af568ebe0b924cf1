-- uses: retrieve_variable_hits, report_heads
WITH found AS (
    SELECT doc_id, variable,
           string_agg('Part ' || chunk_id || ': ' || text, chr(10) ORDER BY merged_rank) AS context,
           string_agg(chunk_id, ',' ORDER BY merged_rank) AS ids, count(*)::INT AS n_parts
    FROM retrieve_variable_hits JOIN passages USING (doc_id, chunk_id)
    WHERE merged_rank <= 2 GROUP BY ALL
)
SELECT doc_id, variable, coalesce(context, '') AS context, coalesce(ids, '') AS ids,
       coalesce(n_parts, 0) AS n_parts
FROM (SELECT DISTINCT doc_id, variable FROM report_heads, variable_queries)
LEFT JOIN found USING (doc_id, variable)
