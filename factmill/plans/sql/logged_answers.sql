-- uses: parsed_replies
WITH tasks AS (
    SELECT run_id, doc_id, obs_year, variable, first(model ORDER BY attempt, reply_id) AS model,
           max(attempt) AS last_attempt, count(*) AS n_calls,
           first(reply_id ORDER BY attempt, reply_id) FILTER (status <> 'failed') AS reply_id
    FROM parsed_replies GROUP BY run_id, doc_id, obs_year, variable
)
SELECT t.run_id, t.doc_id, t.obs_year, t.variable, t.model,
       coalesce(status, if(last_attempt >= 3, 'all retries failed', 'unfinished')) AS outcome,
       n_calls, reply_id, coalesce(value_type, 'none') AS value_type, value_num, labels, source_text
FROM tasks t LEFT JOIN parsed_replies USING (reply_id)
