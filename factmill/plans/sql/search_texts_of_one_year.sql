-- uses: search_texts
SELECT * REPLACE (2006 AS year) FROM search_texts
