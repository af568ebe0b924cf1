-- uses: filing_passages as passages, rule_answers as answers, verdicts
SELECT doc_id, obs_year, variable, cik AS entity, doc_year, ids, value_num,
       array_to_string(labels, '|') AS value_labels, is_match, relative_error, jaccard, error
FROM verdicts
