-- uses: word_hashes
SELECT doc_id, chunk_id, year, (hash % 262144)::INT AS term, sum(tf)::BIGINT AS tf
FROM passage_words JOIN word_hashes USING (term) GROUP BY ALL
