-- uses: parsed_replies
SELECT * EXCLUDE (latencies),
       latencies[ceil(50 * len(latencies) / 100)::INT] AS p50_ms,
       latencies[ceil(95 * len(latencies) / 100)::INT] AS p95_ms
FROM (
    SELECT model, variable, count(*) AS n_calls, count(*) FILTER (attempt > 1) AS n_retries,
           count(*) FILTER (content IS NULL) AS n_no_content,
           count(content) FILTER (status = 'failed') AS n_bad_json,
           2 * count(*) FILTER (status = 'failed' AND attempt = 1)
               + 4 * count(*) FILTER (status = 'failed' AND attempt = 2) AS wait_seconds,
           list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies
    FROM parsed_replies GROUP BY model, variable
)
