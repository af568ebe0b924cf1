-- uses: fit_idf
SELECT doc_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY round(tf * idf, 6) DESC, term)::INT AS rank,
       term, tf, tf * idf AS weight
FROM (SELECT doc_id, term, sum(tf)::BIGINT AS tf FROM passage_terms GROUP BY ALL)
JOIN fit_idf USING (term)
WHERE idf > 0
QUALIFY rank <= 10
