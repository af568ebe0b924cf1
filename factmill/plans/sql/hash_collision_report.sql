-- uses: variable_texts as queries, word_hashes
WITH widths AS (SELECT unnest([1024, 16384, 262144, 4194304]) AS width),
placed AS (SELECT width, term, hash % width AS bucket FROM word_hashes, widths),
corpus AS (
    SELECT *, count(*) OVER (PARTITION BY width, bucket) AS load
    FROM placed WHERE term IN (SELECT term FROM passage_words)
), disturbed AS (
    SELECT width, count(DISTINCT q.term) AS n_hit
    FROM placed q JOIN corpus c USING (width, bucket)
    WHERE q.term <> c.term AND q.term IN (SELECT term FROM query_words) GROUP BY ALL
)
SELECT width, count(term) AS n_terms, count(DISTINCT bucket) AS n_buckets,
       count(*) FILTER (load > 1) AS n_colliding, coalesce(max(load), 0) AS max_load,
       coalesce(max(n_hit), 0) AS n_query_terms_hit
FROM widths LEFT JOIN corpus USING (width) LEFT JOIN disturbed USING (width) GROUP BY ALL
