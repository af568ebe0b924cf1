-- uses: search_texts as queries, passage_words, query_words
WITH model AS (SELECT term, count(*) AS df FROM passage_words WHERE year <= 2006 GROUP BY ALL),
baseline AS (SELECT count(*) AS n FROM passages WHERE year <= 2006),
weighted AS (
    SELECT *, tf * ln((n + 1) / (coalesce(df, 0) + 1)) AS weight,
           sqrt(sum(weight ^ 2) OVER (PARTITION BY query, doc_id, chunk_id)) AS norm
    FROM (FROM passage_words UNION ALL BY NAME FROM query_words)
    LEFT JOIN model USING (term), baseline
)
SELECT q.query AS search_id, p.doc_id, p.chunk_id,
       sum(q.weight * p.weight / (q.norm * p.norm)) AS score
FROM queries s JOIN weighted q USING (query) JOIN weighted p USING (term)
WHERE p.doc_id IS NOT NULL AND p.weight > 0 AND (s.year IS NULL OR s.year = p.year)
GROUP BY ALL HAVING round(score, 6) >= 0.2
