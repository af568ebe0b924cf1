-- uses: build_search_index, consecutive_reports
WITH scores AS (
    SELECT r.doc_id, a.chunk_id, b.chunk_id AS prior_chunk_id,
           sum(a.weight * b.weight / (a.norm * b.norm)) AS score
    FROM consecutive_reports r
    JOIN build_search_index a ON a.doc_id = r.doc_id
    JOIN build_search_index b ON b.doc_id = r.prior_doc_id AND b.term = a.term
    WHERE a.weight > 0 GROUP BY ALL
), best AS (
    SELECT DISTINCT ON (doc_id, chunk_id) * FROM scores
    ORDER BY round(score, 6) DESC, prior_chunk_id
)
SELECT doc_id, chunk_id, prior_doc_id, prior_chunk_id, coalesce(score, 0) AS score
FROM passages JOIN consecutive_reports USING (doc_id) LEFT JOIN best USING (doc_id, chunk_id)
