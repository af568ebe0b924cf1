-- uses: verdicts
WITH bounds AS (
    SELECT 'numeric' AS kind, unnest([0, 10, 50, 100, 500, 1000]) AS setting_bp
    UNION ALL
    SELECT 'categorical', unnest([2500, 5000, 7500, 10000])
)
SELECT variable, setting_bp, count(*) AS total,
       count(*) FILTER (coalesce(relative_error <= setting_bp / 10000,
                                 jaccard >= setting_bp / 10000, is_match)) AS matches,
       matches / total AS accuracy
FROM verdicts JOIN bounds USING (kind) GROUP BY variable, setting_bp
