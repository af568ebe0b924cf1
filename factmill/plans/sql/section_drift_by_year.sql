-- uses: first_filing, filing_sections
WITH counts AS (
    SELECT entity, doc_year, section, term, count(*) AS tf
    FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term
          FROM filing_sections)
    JOIN first_filing USING (doc_id) WHERE entity <> '' GROUP BY ALL
)
SELECT entity, doc_year, section,
       coalesce(sum(a.tf * b.tf), 0) / sqrt(sum(a.tf ^ 2) * sum(b.tf ^ 2)) AS similarity,
       count(*) FILTER (b.tf IS NULL)::INT AS n_new_terms,
       count(*) FILTER (a.tf IS NULL)::INT AS n_dropped_terms
FROM counts a FULL JOIN (SELECT * REPLACE (doc_year + 1 AS doc_year) FROM counts) b
    USING (entity, doc_year, section, term)
GROUP BY ALL HAVING count(a.tf) > 0 AND count(b.tf) > 0
