-- uses: rule_answers, annual_reports
SELECT *, value_num - prior_value AS difference,
       prior_value = 0 OR abs(value_num - prior_value) / abs(prior_value) > 0.01 AS is_material
FROM (
    SELECT cik, variable, obs_year, doc_year, value_num,
           lag(doc_year) OVER reports AS prior_year, lag(value_num) OVER reports AS prior_value
    FROM rule_answers JOIN annual_reports USING (cik, doc_year, doc_id)
    WHERE value_num IS NOT NULL
    WINDOW reports AS (PARTITION BY cik, variable, obs_year ORDER BY doc_year)
)
WHERE value_num <> prior_value
