-- uses: word_hashes
SELECT query, (hash % 262144)::INT AS term, sum(tf)::BIGINT AS tf
FROM query_words JOIN word_hashes USING (term) GROUP BY ALL
