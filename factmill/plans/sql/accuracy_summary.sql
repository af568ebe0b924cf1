-- uses: verdicts
SELECT CASE WHEN grouping(run_id) = 0 THEN 'run' WHEN grouping(model) = 0 THEN 'model'
            WHEN grouping(variable) = 0 THEN 'variable'
            WHEN grouping(obs_year) = 0 THEN 'obs_year' ELSE 'all' END AS level,
       concat(run_id, model, variable, obs_year) AS group_value,
       count(*) AS total, count(*) FILTER (is_match) AS matches, count(error) AS errors,
       matches / greatest(total, 1) AS accuracy
FROM verdicts GROUP BY GROUPING SETS ((), run_id, model, variable, obs_year)
