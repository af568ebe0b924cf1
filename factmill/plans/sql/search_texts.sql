SELECT search_id AS query, query_text, year, coalesce(top_k, 5) AS top_k FROM saved_searches
