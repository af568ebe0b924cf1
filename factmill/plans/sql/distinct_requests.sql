SELECT DISTINCT request_id, coalesce(ltrim(cik, '0'), '') AS entity,
       coalesce(year, 2006) AS doc_year, target_years, requested_at
FROM run_requests
