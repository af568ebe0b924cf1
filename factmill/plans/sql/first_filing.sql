-- The first filing of each company and year, and how many filings there are to choose from.
-- uses: filing_identities
SELECT entity, doc_year, first(doc_id ORDER BY split_ord, doc_id) AS doc_id,
       count(*) AS n_candidates
FROM filing_identities WHERE doc_year IS NOT NULL GROUP BY ALL
