SELECT model, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start,
       count(*) AS n_calls, count(*) FILTER (attempt > 1) AS n_retries,
       count(*) FILTER (http_status = 429) AS n_rate_limited,
       count(*) FILTER (http_status IS NULL OR http_status NOT IN (200, 429)) AS n_other_errors,
       avg(latency_ms) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM model_replies) GROUP BY ALL
