-- uses: rule_answers
SELECT DISTINCT ON (cik, variable, obs_year) cik, variable, obs_year, value_num, doc_id, doc_year
FROM rule_answers WHERE cik IS NOT NULL AND value_num IS NOT NULL
ORDER BY doc_year DESC, doc_id DESC
