-- uses: question_texts as queries, query_weights
SELECT query AS question_id, term, tf, df, weight, norm FROM query_weights
