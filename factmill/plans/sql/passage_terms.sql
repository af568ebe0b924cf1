-- What is indexed: words, unless hash buckets stand in for them.
-- uses: passage_words
SELECT * FROM passage_words
