-- The rows of `texts` split at item headings. A private-use character marks the splits.
WITH marked AS (
    SELECT doc_id, split(regexp_replace(
               text, '\n(ITEM<space>+[0-9]+[A-Z]?\.?<space>*[A-Z][^\n]+)',
               chr(57344) || '\1' || chr(57344), 'gi'), chr(57344)) AS pieces
    FROM texts
), numbered AS (
    SELECT doc_id, unnest(range(len(pieces))) AS position, unnest(pieces) AS piece FROM marked
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY position) - 1)::INT AS piece_no,
       position % 2 = 1 AS is_heading, piece
FROM numbered WHERE NOT regexp_full_match(piece, '<space>*')
