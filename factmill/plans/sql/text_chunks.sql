-- The rows of `texts` cut under each of `chunk_settings`. Every step of the recursion cuts an
-- overfull buffer, or takes in the next piece, or emits what is left.
-- uses: text_pieces, chunk_settings
WITH RECURSIVE steps (doc_id, chunk_size, overlap, step, pieces, buffer, emitted) AS (
    SELECT doc_id, chunk_size, overlap, 0, list(piece ORDER BY piece_no), '', NULL::VARCHAR
    FROM text_pieces, chunk_settings GROUP BY doc_id, chunk_size, overlap
    UNION ALL
    SELECT doc_id, chunk_size, overlap, step + 1,
           if(is_overfull, pieces, pieces[2:]),
           CASE WHEN is_overfull THEN substr(buffer, cut - overlap + 1)
                WHEN must_flush AND length(buffer) > overlap
                    THEN right(buffer, overlap) || pieces[1]
                WHEN must_flush THEN pieces[1]
                ELSE buffer || pieces[1] END,
           CASE WHEN is_overfull THEN left(buffer, cut)
                WHEN must_flush THEN buffer
                WHEN pieces = [] AND NOT regexp_full_match(buffer, '<space>*') THEN buffer END
    FROM (
        SELECT *,
               length(buffer) > chunk_size AS is_overfull,
               buffer <> '' AND length(buffer) + length(pieces[1]) > chunk_size AS must_flush,
               length(regexp_extract(left(buffer, chunk_size), '(?s)^.*\n\n')) AS paragraph,
               length(regexp_extract(left(buffer, chunk_size), '(?s)^.*\n')) AS line,
               length(regexp_extract(left(buffer, chunk_size), '(?s)^.*\. ')) AS sentence,
               length(regexp_extract(left(buffer, chunk_size), '(?s)^.*, ')) AS clause,
               CASE WHEN paragraph - 2 > chunk_size // 2 THEN paragraph
                    WHEN line - 1 > chunk_size // 2 THEN line
                    WHEN sentence - 2 > chunk_size // 2 THEN sentence
                    WHEN clause - 2 > chunk_size // 2 THEN clause
                    ELSE chunk_size END AS cut
        FROM steps WHERE buffer IS NOT NULL
    )
), stripped AS (
    SELECT doc_id, chunk_size, overlap, step,
           regexp_replace(emitted, '^<space>+|<space>+$', '', 'g') AS text
    FROM steps WHERE emitted IS NOT NULL
)
SELECT doc_id, chunk_size, overlap, row_number() OVER so_far - 1 AS chunk_id, text,
       (sum(length(text)) OVER so_far - length(text))::BIGINT AS char_start
FROM stripped WINDOW so_far AS (PARTITION BY doc_id, chunk_size, overlap ORDER BY step)
