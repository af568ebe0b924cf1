SELECT doc_id, chunk_id, year, term, count(*) AS tf
FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM passages)
GROUP BY ALL
