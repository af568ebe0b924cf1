-- What is searched for: words, unless hash buckets stand in for them.
-- uses: query_words
SELECT * FROM query_words
