-- uses: build_search_index
SELECT doc_id, chunk_id, count(term)::INT AS n_terms, coalesce(max(norm), 0) AS norm
FROM passages LEFT JOIN build_search_index USING (doc_id, chunk_id) GROUP BY ALL
