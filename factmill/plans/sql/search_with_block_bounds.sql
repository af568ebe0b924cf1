-- uses: search_texts as queries, search_hits
SELECT * FROM search_hits
