-- uses: logged_answers
SELECT * EXCLUDE (labels, source_text),
       if(labels = [], '', array_to_string(labels, '|')) AS value_labels, source_text
FROM logged_answers
