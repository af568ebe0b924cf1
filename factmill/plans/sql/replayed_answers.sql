-- uses: planned_tasks, assemble_contexts, parsed_replies
WITH latest AS (
    SELECT * FROM parsed_replies
    QUALIFY run_id = max(run_id) OVER (PARTITION BY doc_id, obs_year, variable)
), tries AS (
    SELECT DISTINCT ON (doc_id, obs_year, variable, attempt) * FROM latest
    WHERE attempt BETWEEN 1 AND 3 ORDER BY reply_id
), deciding AS (
    SELECT DISTINCT ON (doc_id, obs_year, variable) * FROM tries
    WHERE status <> 'failed' ORDER BY attempt
)
SELECT doc_id, obs_year, variable, cik, doc_year, tag, ids, coalesce(attempt, 3) AS attempts,
       coalesce(value_type, 'none') AS value_type, value_num, labels, source_text,
       nullif(coalesce(status, 'all retries failed'), 'ok') AS failure
FROM planned_tasks JOIN assemble_contexts USING (doc_id, variable)
LEFT JOIN deciding USING (doc_id, obs_year, variable)
