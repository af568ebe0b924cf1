-- uses: verdicts
SELECT run_id, count(*) AS total, count(*) FILTER (is_match) AS matches,
       count(*) FILTER (error = 'extraction_failed') AS n_failed, matches / total AS accuracy
FROM verdicts GROUP BY run_id
