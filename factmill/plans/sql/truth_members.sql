-- uses: truth_entries
WITH members AS (
    SELECT file_id, entry_no, unnest(json_keys(variables)) AS variable,
           unnest(variables -> '$.*') AS member
    FROM truth_entries
)
SELECT file_id, entry_no, variable, (member -> '$.value') AS value,
       CASE WHEN value IS NULL OR json_type(value) = 'NULL' THEN 'none'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(value, '"[+-]?[0-9]+(\.[0-9]+)?"') THEN 'number'
            WHEN json_type(value) = 'ARRAY'
             AND list_has_all(['VARCHAR'], json_type(value, '$[*]')) THEN 'labels'
            ELSE 'other' END AS value_type,
       CASE value_type WHEN 'number' THEN (value ->> '$')::DOUBLE END AS value_num,
       CASE value_type WHEN 'labels' THEN value ->> '$[*]' END AS labels,
       list_sort(list_distinct(list_transform(json_extract(member, '$.source_chunk_ids[*]'),
           lambda id: if(json_type(id) IN ('BIGINT', 'UBIGINT'), id::BIGINT, NULL)))) AS cited
FROM members
