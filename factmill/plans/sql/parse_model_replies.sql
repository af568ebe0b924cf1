-- uses: parsed_replies
SELECT reply_id, status, value_type, value_num,
       if(labels = [], '', array_to_string(labels, '|')) AS value_labels, source_text
FROM parsed_replies
