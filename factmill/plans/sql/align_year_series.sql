-- uses: passage_sentences, extract_money_amounts
WITH lists AS (
    SELECT doc_id, chunk_id, sentence_no, regexp_extract_all(sentence, pattern) AS amounts,
           regexp_extract_all(regexp_replace(sentence, pattern, '$million', 'g'),
                              '\b(?:19|20)[0-9]{2}\b') AS years
    FROM passage_sentences, amount_pattern WHERE sentence ILIKE '%respectively%'
), pairs AS (
    SELECT doc_id, chunk_id, sentence_no, unnest(range(len(years)))::INT AS pair_no,
           unnest(years)::INT AS obs_year, unnest(amounts) AS amount_text
    FROM lists WHERE len(years) = len(amounts)
)
SELECT * EXCLUDE (amount_text)
FROM pairs
JOIN (SELECT DISTINCT amount_text, millions FROM extract_money_amounts) USING (amount_text)
