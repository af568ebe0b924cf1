-- uses: distinct_requests, first_documents
SELECT request_id, entity, doc_year, coalesce(n_candidates, 0) AS n_candidates,
       CASE WHEN doc_id IS NULL THEN 'not_found' WHEN text = '' THEN 'empty_document' ELSE 'ok' END
           AS status,
       doc_id, company, file_name, length(text) AS n_chars
FROM distinct_requests LEFT JOIN first_documents USING (entity, doc_year)
