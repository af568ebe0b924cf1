-- The 32-bit MurmurHash3 (x86, seed 42) of every word of the passages and the queries.
-- uses: passage_words, query_words
WITH words AS (
    SELECT term FROM passage_words UNION SELECT term FROM query_words
), blocks AS (
    SELECT term, length(term) AS n, 4294967296::HUGEINT AS wrap,
           list_transform(range(0, length(term), 4), lambda i:
               (ascii(term[i + 1]) + (ascii(term[i + 2]) << 8) + (ascii(term[i + 3]) << 16)
                + (ascii(term[i + 4]) << 24))::HUGEINT * 3432918353 % 4294967296) AS keys
    FROM words
), scrambled AS (
    SELECT *, list_transform(keys, lambda k: ((k << 15) + (k >> 17)) * 461845907 % wrap) AS mixed
    FROM blocks
), folded AS (
    SELECT *, list_reduce(mixed[1:n // 4], lambda h, k:
                  (((xor(h, k) << 13) + (xor(h, k) >> 19)) * 5 + 3864292196) % wrap,
                  42::HUGEINT) AS body
    FROM scrambled
), finished AS (
    SELECT term, xor(xor(body, coalesce(mixed[n // 4 + 1], 0)), n) AS a,
           xor(a, a >> 16) * 2246822507 % wrap AS b, xor(b, b >> 13) * 3266489909 % wrap AS c
    FROM folded
)
SELECT term, xor(c, c >> 16)::BIGINT AS hash FROM finished
