-- uses: extract_variables_by_rule, extract_variables_by_model
SELECT DISTINCT ON (doc_id, obs_year, variable)
       doc_id, obs_year, variable, extractor, value_num, value_labels, source_text, ids, error
FROM (SELECT *, 'rule' AS extractor FROM extract_variables_by_rule WHERE error IS NULL
      UNION ALL BY NAME
      SELECT *, 'model' AS extractor FROM extract_variables_by_model)
ORDER BY extractor = 'model'
