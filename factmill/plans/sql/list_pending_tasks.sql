-- uses: planned_tasks, logged_answers
SELECT doc_id, obs_year, variable, count(run_id) AS n_runs,
       coalesce(sum(n_calls), 0)::BIGINT AS n_calls,
       CASE WHEN count(run_id) = 0 THEN 'never_asked'
            WHEN bool_or(outcome = 'unfinished') THEN 'interrupted' ELSE 'failed' END AS reason
FROM planned_tasks LEFT JOIN logged_answers USING (doc_id, obs_year, variable)
GROUP BY doc_id, obs_year, variable
HAVING count(*) FILTER (outcome = 'ok') = 0
