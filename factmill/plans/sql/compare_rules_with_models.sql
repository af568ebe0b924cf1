-- uses: rule_and_model_answers as answers, verdicts
SELECT variable, m.model, count(*) AS n_tasks,
       count(*) FILTER (r.is_match AND m.is_match) AS both_right,
       count(*) FILTER (r.is_match AND NOT m.is_match) AS rule_only,
       count(*) FILTER (NOT r.is_match AND m.is_match) AS model_only,
       count(*) FILTER (NOT r.is_match AND NOT m.is_match) AS neither_right
FROM verdicts m JOIN verdicts r USING (doc_id, obs_year, variable)
WHERE m.run_id IS NOT NULL AND r.run_id IS NULL AND m.expected_type = m.needed
GROUP BY ALL
