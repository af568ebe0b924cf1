-- uses: query_terms, fit_idf
WITH corpus AS (
    SELECT count(*) AS n, (SELECT sum(tf) FROM passage_terms) / count(*) AS mean_length
    FROM passages
), counted AS (
    SELECT *, sum(tf) OVER (PARTITION BY doc_id, chunk_id) AS length FROM passage_terms
)
SELECT query, doc_id, chunk_id, year,
       sum(ln(1 + (n - df + 0.5) / (df + 0.5))
           * 2.2 * p.tf / (p.tf + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
FROM counted p JOIN query_terms USING (term) JOIN fit_idf USING (term), corpus
GROUP BY ALL
