-- uses: truth_values
SELECT DISTINCT doc_id, variable, chunk_id
FROM (SELECT doc_id, variable, unnest(cited) AS chunk_id FROM truth_values)
JOIN passages USING (doc_id, chunk_id)
