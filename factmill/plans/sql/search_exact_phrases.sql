WITH phrases AS (
    SELECT search_id, year, len(words) AS n, unnest(words) AS term, unnest(range(len(words))) AS i
    FROM (SELECT *, regexp_extract_all(lower(query_text), '[a-z0-9_]+') AS words
          FROM saved_searches)
), positions AS (
    SELECT doc_id, chunk_id, year, unnest(words) AS term, unnest(range(len(words))) AS i
    FROM (SELECT *, regexp_extract_all(lower(text), '[a-z0-9_]+') AS words FROM passages)
), starts AS (
    SELECT search_id, doc_id, chunk_id, p.i - s.i AS start
    FROM phrases s JOIN positions p USING (term) WHERE coalesce(s.year, p.year) = p.year
    GROUP BY ALL HAVING count(*) = max(n)
)
SELECT search_id, doc_id, chunk_id, count(*)::INT AS n_matches, min(start)::INT AS first_pos
FROM starts GROUP BY ALL
