-- uses: assemble_documents
WITH chosen AS (
    SELECT first(doc_id ORDER BY split_ord, doc_id) AS doc_id
    FROM filing_identities GROUP BY entity, doc_year
)
SELECT entity, doc_year, doc_id, company, file_name, text, 1 AS load_no
FROM chosen JOIN assemble_documents USING (doc_id)
WHERE problem IS NULL
