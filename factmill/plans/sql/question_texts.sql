SELECT DISTINCT question_id AS query, query_text, doc_id, coalesce(top_k, 5) AS top_k
FROM doc_questions
