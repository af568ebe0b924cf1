-- uses: question_texts as queries, question_texts as asked, own_document_scores
SELECT query AS question_id,
       row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, chunk_id)::INT AS rank,
       doc_id, chunk_id, score
FROM own_document_scores JOIN queries USING (query, doc_id)
QUALIFY rank <= top_k
