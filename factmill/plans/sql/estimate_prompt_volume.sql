-- uses: render_prompts
SELECT variable, count(*) AS n_tasks, count(*) FILTER (ids = '') AS n_without_context,
       sum(length(system_msg || prompt))::BIGINT AS total_chars,
       max(length(system_msg || prompt)) AS max_chars
FROM render_prompts GROUP BY variable
