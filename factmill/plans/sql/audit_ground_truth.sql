-- uses: truth_members
WITH usable AS (SELECT file_id FROM truth_files WHERE status <> 'unusable'),
entry_counts AS (
    SELECT file_id, count(entry_no)::INT AS n_entries,
           (count(entry_no) - count(obs_year))::INT AS n_no_year,
           (count(obs_year) - count(DISTINCT obs_year))::INT AS n_repeated_years
    FROM usable LEFT JOIN truth_entries USING (file_id) GROUP BY file_id
), value_counts AS (
    SELECT file_id, count(variable)::INT AS n_values,
           (count(variable) - count(kind))::INT AS n_unregistered,
           count(*) FILTER (kind = 'numeric' AND value_type <> 'number'
                            OR kind = 'categorical' AND value_type <> 'labels')::INT AS n_wrong_type
    FROM usable LEFT JOIN truth_members USING (file_id) LEFT JOIN variable_specs USING (variable)
    GROUP BY file_id
)
SELECT file_id, doc_id, status,
       doc_id IN (SELECT doc_id FROM filings UNION SELECT doc_id FROM passages) AS doc_known,
       n_entries, n_no_year, n_repeated_years, n_values, n_unregistered, n_wrong_type
FROM truth_files LEFT JOIN entry_counts USING (file_id) LEFT JOIN value_counts USING (file_id)
