-- uses: verdicts
SELECT run_id, doc_id, obs_year, variable, model, is_match, relative_error, jaccard, error
FROM verdicts
