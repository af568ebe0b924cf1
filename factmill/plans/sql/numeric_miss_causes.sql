-- uses: verdicts
WITH misses AS (
    SELECT * FROM verdicts WHERE kind = 'numeric' AND error IS NULL AND NOT is_match
), readings AS (
    SELECT *, 1 AS place, 'sign' AS reading, -value_num AS x, expected_num AS target FROM misses
    UNION ALL
    SELECT *, 2, 'scale',
           unnest([value_num * 1e3, value_num / 1e3, value_num * 1e6, value_num / 1e6]),
           expected_num
    FROM misses
    UNION ALL
    SELECT m.*, 3, 'wrong_year', m.value_num, t.value_num
    FROM misses m JOIN truth_values t USING (doc_id, variable) WHERE t.obs_year <> m.obs_year
)
SELECT run_id, doc_id, obs_year, variable, value_num AS extracted, expected_num AS expected,
       coalesce(arg_min(reading, place)
                    FILTER (if(target = 0, x = 0, abs(x - target) / abs(target) <= 0.01)),
                if(max(relative_error) <= 0.1, 'near', 'other')) AS cause
FROM readings GROUP BY run_id, doc_id, obs_year, variable, value_num, expected_num
