-- uses: fit_idf
SELECT doc_id, chunk_id, term, year, tf, tf * idf AS weight,
       sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY doc_id, chunk_id)) AS norm
FROM passage_terms JOIN fit_idf USING (term)
