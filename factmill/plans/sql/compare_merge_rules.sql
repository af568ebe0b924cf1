-- uses: retrieve_variable_hits
WITH merits AS (
    SELECT doc_id, variable, chunk_id, max(round(score, 6)) AS best_score,
           round(sum(1 / (60 + rank)), 9) AS fused_score
    FROM top_k_per_query GROUP BY ALL
), lists AS (
    SELECT doc_id, variable,
           list(chunk_id ORDER BY merged_rank NULLS LAST)[:2] AS by_first,
           list(chunk_id ORDER BY best_score DESC, chunk_id)[:2] AS by_best,
           list(chunk_id ORDER BY fused_score DESC, chunk_id)[:2] AS by_fusion
    FROM merits LEFT JOIN retrieve_variable_hits USING (doc_id, variable, chunk_id)
    GROUP BY doc_id, variable
)
SELECT doc_id, variable, array_to_string(by_first, ',') AS first_ids,
       array_to_string(by_best, ',') AS best_ids, array_to_string(by_fusion, ',') AS fused_ids,
       list_sort(by_best) <> list_sort(by_first) AS best_differs,
       list_sort(by_fusion) <> list_sort(by_first) AS fused_differs
FROM lists
