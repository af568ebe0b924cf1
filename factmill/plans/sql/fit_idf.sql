-- uses: passage_terms
SELECT term, count(*) AS df, sum(tf)::BIGINT AS n_occurrences,
       ln((SELECT count(*) + 1 FROM passages) / (count(*) + 1)) AS idf
FROM passage_terms GROUP BY term
