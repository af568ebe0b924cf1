-- uses: report_heads, active_variables
SELECT *, unnest(range(doc_year - 4, doc_year + 1))::INT AS obs_year
FROM report_heads, active_variables
