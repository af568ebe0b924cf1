-- uses: validate_target_years, load_requested_filings, extract_and_score_by_rule
WITH served AS (
    SELECT request_id, doc_id, count(variable) AS total, count(*) FILTER (is_match) AS matches
    FROM load_requested_filings
    JOIN (SELECT DISTINCT request_id, obs_year FROM validate_target_years WHERE accepted)
        USING (request_id)
    LEFT JOIN extract_and_score_by_rule USING (doc_id, obs_year)
    WHERE status = 'ok' GROUP BY ALL
)
SELECT request_id, if(accepted, status, 'invalid_years') AS status, served.doc_id, total, matches,
       matches / greatest(total, 1) AS accuracy
FROM load_requested_filings
JOIN (SELECT DISTINCT request_id, accepted FROM validate_target_years) USING (request_id)
LEFT JOIN served USING (request_id)
