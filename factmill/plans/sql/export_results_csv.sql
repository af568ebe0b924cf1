-- uses: verdicts
SELECT run_id, doc_id, obs_year, variable, value_num AS extracted_num,
       if(labels = [], '', array_to_string(labels, '|')) AS extracted_labels, expected_num,
       if(expected_labels = [], '', array_to_string(expected_labels, '|')) AS expected_labels,
       is_match
FROM verdicts
