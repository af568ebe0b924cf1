-- uses: search_texts as queries, bm25_scores as query_scores, search_hits
SELECT * FROM search_hits
