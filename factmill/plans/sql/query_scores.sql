-- uses: query_weights, build_search_index
SELECT query, doc_id, chunk_id, year, sum(q.weight * p.weight) / (q.norm * p.norm) AS score,
       count(*)::INT AS n_shared
FROM query_weights q JOIN build_search_index p USING (term)
GROUP BY query, doc_id, chunk_id, year, q.norm, p.norm
HAVING sum(q.weight * p.weight) > 0
