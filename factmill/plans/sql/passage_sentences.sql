WITH cut AS (
    SELECT doc_id, chunk_id, list_filter(list_transform(
               split(regexp_replace(text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)),
               lambda piece: regexp_replace(piece, '^<space>+|<space>+$', '', 'g')),
               lambda piece: piece <> '') AS pieces
    FROM passages
)
SELECT doc_id, chunk_id, unnest(range(len(pieces)))::INT AS sentence_no, unnest(pieces) AS sentence
FROM cut
