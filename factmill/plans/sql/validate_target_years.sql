-- uses: distinct_requests
WITH listed AS (
    SELECT request_id, doc_year,
           unnest(if(target_years <> '', split(target_years, ','),
                     range(doc_year - 4, doc_year + 1)::VARCHAR[])) AS written
    FROM distinct_requests
), judged AS (
    SELECT DISTINCT request_id, trim(written, ' ') AS entry,
           CASE WHEN regexp_full_match(entry, '[0-9]{1,9}') THEN entry::INT END AS obs_year,
           CASE WHEN obs_year IS NULL THEN 'malformed'
                WHEN obs_year BETWEEN doc_year - 4 AND doc_year THEN 'ok'
                ELSE 'out_of_range' END AS verdict
    FROM listed
)
SELECT *, bool_and(verdict = 'ok') OVER (PARTITION BY request_id) AS accepted FROM judged
