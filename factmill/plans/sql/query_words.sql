-- The words of the table `queries`, which has a key `query` and a `query_text`.
SELECT query, term, count(*) AS tf
FROM (SELECT *, unnest(regexp_extract_all(lower(query_text), '[a-z0-9_]+')) AS term FROM queries)
GROUP BY ALL
