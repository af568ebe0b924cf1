-- Cosines under each document's own IDF, for the pairs of query and document in `asked`.
-- uses: passage_terms, query_terms
WITH sizes AS (SELECT doc_id, count(*) AS n FROM passages GROUP BY ALL),
frequencies AS (SELECT doc_id, term, count(*) AS df FROM passage_terms GROUP BY ALL),
p AS (
    SELECT doc_id, chunk_id, term, tf * ln((n + 1) / (df + 1)) AS weight,
           sqrt(sum(weight ^ 2) OVER (PARTITION BY doc_id, chunk_id)) AS norm
    FROM passage_terms JOIN frequencies USING (doc_id, term) JOIN sizes USING (doc_id)
), q AS (
    SELECT doc_id, query, term, tf * ln((n + 1) / (coalesce(df, 0) + 1)) AS weight,
           sqrt(sum(weight ^ 2) OVER (PARTITION BY doc_id, query)) AS norm
    FROM asked JOIN query_terms USING (query) JOIN sizes USING (doc_id)
    LEFT JOIN frequencies USING (doc_id, term)
)
SELECT query, doc_id, chunk_id, sum(q.weight * p.weight) / (q.norm * p.norm) AS score,
       count(*)::INT AS n_shared
FROM q JOIN p USING (doc_id, term)
GROUP BY query, doc_id, chunk_id, q.norm, p.norm
HAVING sum(q.weight * p.weight) > 0
