-- uses: truth_files
SELECT file_id, entry_no, entry -> '$.variables' AS variables,
       CASE WHEN json_type(entry, '$.year') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(entry ->> '$.year' AS INT) END AS obs_year
FROM (SELECT file_id, unnest(range(len(entries))) AS entry_no, unnest(entries) AS entry
      FROM truth_files)
