-- uses: filing_identities, filing_sections
WITH joined AS (
    SELECT doc_id,
           string_agg(upper(section) || chr(10) || text, chr(10) || chr(10) ORDER BY position)
               AS body
    FROM filing_sections WHERE text <> '' GROUP BY doc_id
)
SELECT doc_id, entity, doc_year, company, file_name,
       regexp_replace(coalesce(body, ''), '<space>+$', '') AS text,
       CASE WHEN doc_year IS NULL THEN 'bad_year' WHEN body IS NULL THEN 'empty_document' END
           AS problem
FROM filing_identities LEFT JOIN joined USING (doc_id)
