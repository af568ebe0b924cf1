SELECT item_id AS query, text AS query_text, NULL::INT AS year, 5 AS top_k FROM benchmark
