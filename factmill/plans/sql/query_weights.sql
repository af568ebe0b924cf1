-- uses: query_terms, fit_idf
SELECT *, sqrt(sum(weight ^ 2) OVER (PARTITION BY query)) AS norm
FROM (
    SELECT query, term, tf, coalesce(df, 0) AS df,
           tf * coalesce(idf, ln((SELECT count(*) + 1 FROM passages))) AS weight
    FROM query_terms LEFT JOIN fit_idf USING (term)
)
