-- uses: verdicts
WITH compared AS (
    SELECT run_id, started_at, is_match,
           lag(is_match) OVER (PARTITION BY doc_id, obs_year, variable ORDER BY started_at, run_id)
               AS was_match
    FROM verdicts
    JOIN (SELECT run_id, min(sent_at) AS started_at FROM model_replies GROUP BY ALL) USING (run_id)
)
SELECT run_id, started_at, count(*) AS n_tasks, count(was_match) AS n_compared,
       count(*) FILTER (was_match AND NOT is_match) AS n_broken,
       count(*) FILTER (is_match AND NOT was_match) AS n_fixed
FROM compared GROUP BY ALL
