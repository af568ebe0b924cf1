-- uses: passage_sentences
WITH phrases AS (
    SELECT variable, kind, unnest(anchors) AS phrase, true AS is_anchor FROM variable_specs
    UNION ALL
    SELECT variable, kind, unnest(excludes), false FROM variable_specs
)
SELECT doc_id, chunk_id, sentence_no, variable, sentence
FROM passage_sentences, phrases
WHERE kind = 'numeric' AND phrase <> ''
GROUP BY ALL
HAVING bool_or(is_anchor) AND bool_and(contains(lower(sentence), lower(phrase)) = is_anchor)
