"""DuckDB reference queries used to test the jobs that can be expressed in SQL."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

SIMILARITY_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words) - 2, 1) + 1),
                                 lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])))
               AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
          GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached(doc_id, via) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON via = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM (SELECT doc_id, min(via) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
"""

BEST_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
), counts AS MATERIALIZED (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id,
                 unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
           sum(tf) OVER (PARTITION BY id) AS n_terms,
           count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER () AS all_terms,
           (SELECT count(DISTINCT id) FROM counts WHERE NOT is_item) AS n_docs
    FROM counts WHERE NOT is_item
), scored AS (
    SELECT item.id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * postings.tf
                  // (1000 * postings.tf + 20 * (50 + 50 * n_terms * n_docs // all_terms))))::BIGINT
               AS score
    FROM counts item JOIN postings USING (term)
    WHERE item.is_item
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 50
"""
