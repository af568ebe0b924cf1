-- uses: filing_identities, filing_sections
SELECT coalesce(doc_year, -1) AS doc_year, section, count(*) AS n_filings,
       count(*) FILTER (text IS NULL) AS n_null,
       count(*) FILTER (text = '') AS n_empty,
       count(*) FILTER (text <> '' AND is_blank) AS n_blank,
       count(*) FILTER (NOT is_blank) AS n_filled,
       coalesce(sum(length(text)) FILTER (NOT is_blank), 0)::BIGINT AS total_chars,
       coalesce(max(length(text)) FILTER (NOT is_blank), 0) AS max_chars
FROM (SELECT *, regexp_full_match(text, '<space>*') AS is_blank FROM filing_sections)
JOIN filing_identities USING (doc_id)
GROUP BY ALL
