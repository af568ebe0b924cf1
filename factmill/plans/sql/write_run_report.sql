-- uses: verdicts
WITH entries AS (
    SELECT run_id, doc_id, obs_year, string_agg(variable, ',' ORDER BY variable) AS variables,
           count(*) FILTER (is_match) AS year_matches, count(*) AS year_total
    FROM verdicts GROUP BY ALL
), headers AS (
    SELECT run_id, doc_id, string_agg(obs_year, ',' ORDER BY obs_year) AS years,
           sum(year_total)::BIGINT AS total, sum(year_matches)::BIGINT AS matches
    FROM entries GROUP BY ALL
)
SELECT run_id, doc_id, obs_year,
       (row_number() OVER (PARTITION BY run_id, doc_id ORDER BY obs_year) - 1)::INT AS entry_no,
       variables, year_matches, years, total, matches, matches / total AS accuracy
FROM entries JOIN headers USING (run_id, doc_id)
