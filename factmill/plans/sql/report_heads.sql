-- Each document of the passages, with the company and year of its first passage.
SELECT doc_id, first(cik ORDER BY chunk_id) AS cik, first(year ORDER BY chunk_id) AS doc_year
FROM passages GROUP BY doc_id
