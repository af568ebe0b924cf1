-- uses: replayed_answers
SELECT doc_id, obs_year, variable, attempts, value_type, value_num,
       if(labels = [], '', array_to_string(labels, '|')) AS value_labels, source_text, tag, ids,
       failure AS error
FROM replayed_answers
