-- uses: fit_idf
SELECT term, df, min(year) AS first_year, max(year) AS last_year, idf
FROM passage_terms JOIN fit_idf USING (term) GROUP BY ALL
