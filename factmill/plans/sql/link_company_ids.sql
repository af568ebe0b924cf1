-- uses: filing_identities
WITH RECURSIVE names AS (
    SELECT DISTINCT entity, trim(regexp_replace(lower(company), '<space>+', ' ', 'g')) AS name
    FROM filing_identities WHERE entity <> ''
), reachable (entity, other) AS (
    SELECT entity, entity FROM names
    UNION
    SELECT r.entity, b.entity
    FROM reachable r JOIN names a ON a.entity = r.other JOIN names b ON b.name = a.name
    WHERE a.name <> ''
)
SELECT r.entity, min(other) AS group_entity, count(DISTINCT other) AS n_entities,
       count(DISTINCT doc_id) AS n_filings
FROM reachable r JOIN filing_identities f ON f.entity = r.other GROUP BY ALL
