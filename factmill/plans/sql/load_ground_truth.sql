-- uses: truth_values
SELECT * EXCLUDE (labels, cited), if(labels = [], '', array_to_string(labels, '|')) AS value_labels,
       coalesce(array_to_string(cited, ','), '') AS source_chunk_ids
FROM truth_values
