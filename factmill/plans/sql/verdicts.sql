-- The rows of `answers` compared with the truth.
-- uses: logged_answers as answers, truth_values, active_variables
WITH paired AS (
    SELECT a.*, kind, t.value_type AS expected_type, t.value_num AS expected_num,
           t.labels AS expected_labels,
           CASE kind WHEN 'numeric' THEN 'number' WHEN 'categorical' THEN 'labels' END AS needed,
           CASE WHEN a.value_type = 'none' THEN 'extraction_failed'
                WHEN needed IS NULL THEN 'unknown_kind'
                WHEN a.value_type <> needed THEN 'invalid_value'
                WHEN t.value_type IS DISTINCT FROM needed THEN 'missing_truth' END AS error,
           list_distinct(list_transform(a.labels, lambda label:
               regexp_replace(lower(label), '^<space>+|<space>+$', '', 'g'))) AS answered,
           list_distinct(list_transform(t.labels, lambda label:
               regexp_replace(lower(label), '^<space>+|<space>+$', '', 'g'))) AS expected
    FROM answers a JOIN active_variables USING (variable)
    LEFT JOIN truth_values t USING (doc_id, obs_year, variable)
)
SELECT *,
       CASE WHEN error IS NULL AND expected_num <> 0
            THEN abs(value_num - expected_num) / abs(expected_num) END AS relative_error,
       CASE WHEN error IS NULL AND kind = 'categorical'
            THEN len(list_intersect(answered, expected))
                 / greatest(len(list_distinct(answered || expected)), 1) END AS jaccard,
       error IS NULL AND coalesce(relative_error <= 0.01, jaccard >= 0.5, value_num = 0) AS is_match
FROM paired
