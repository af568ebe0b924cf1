-- uses: rule_answers
SELECT doc_id, obs_year, variable, value_num, array_to_string(labels, '|') AS value_labels,
       source_text, tag, ids,
       CASE WHEN kind NOT IN ('numeric', 'categorical') THEN 'unknown_kind'
            WHEN value_type = 'none' THEN 'not_found' END AS error
FROM rule_answers JOIN variable_specs USING (variable, tag)
