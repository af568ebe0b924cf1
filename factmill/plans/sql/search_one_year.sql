-- uses: search_texts_of_one_year as queries, search_hits
SELECT * FROM search_hits
