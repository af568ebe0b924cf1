-- uses: filing_identities
SELECT entity, doc_year, doc_id, split, file_name, count(*) OVER same AS n_filings,
       max(landed_at) OVER same AS last_landed_at
FROM filing_identities WHERE doc_year IS NOT NULL
WINDOW same AS (PARTITION BY entity, doc_year)
QUALIFY row_number() OVER (PARTITION BY entity, doc_year ORDER BY split_ord, doc_id) = 1
