-- uses: truth_members
WITH final AS (
    SELECT doc_id, file_id, obs_year, max(entry_no) AS entry_no
    FROM truth_files JOIN truth_entries USING (file_id)
    WHERE status = 'current' AND obs_year IS NOT NULL GROUP BY ALL
)
SELECT doc_id, obs_year, variable, file_id, value_type, value_num, labels, cited
FROM final JOIN truth_members USING (file_id, entry_no)
