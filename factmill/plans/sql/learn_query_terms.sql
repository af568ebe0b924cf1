-- uses: cited_passages, passage_words
WITH examples AS (
    SELECT doc_id, variable, p.chunk_id, c.chunk_id IS NOT NULL AS is_cited
    FROM (SELECT DISTINCT doc_id, variable FROM cited_passages) JOIN passages p USING (doc_id)
    LEFT JOIN cited_passages c USING (doc_id, variable, chunk_id)
), totals AS (
    SELECT variable, count(*) FILTER (is_cited) AS p, count(*) FILTER (NOT is_cited) AS r
    FROM examples GROUP BY ALL
), counts AS (
    SELECT variable, term, count(*) FILTER (is_cited) AS n_cited,
           count(*) FILTER (NOT is_cited) AS n_other
    FROM examples JOIN passage_words USING (doc_id, chunk_id) GROUP BY ALL
), scored AS (
    SELECT *, n_cited / p * ln(((n_cited + 0.5) / (p - n_cited + 0.5))
                               / ((n_other + 0.5) / (r - n_other + 0.5))) AS score
    FROM counts JOIN totals USING (variable)
)
SELECT variable,
       row_number() OVER (PARTITION BY variable ORDER BY round(score, 6) DESC, term)::INT AS rank,
       term, n_cited, n_other, score
FROM scored WHERE round(score, 6) > 0 QUALIFY rank <= 10
