-- uses: assemble_documents as texts, swept_chunk_settings as chunk_settings, text_chunks
WITH pieces AS (
    SELECT doc_id, unnest(split(regexp_replace(text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)))
               AS piece
    FROM texts
), series AS (
    SELECT DISTINCT doc_id, regexp_replace(piece, '^<space>+|<space>+$', '', 'g') AS sentence
    FROM pieces WHERE contains(lower(piece), 'respectively')
), whole AS (
    SELECT chunk_size, overlap, count(DISTINCT (doc_id, sentence)) AS n_whole
    FROM series JOIN text_chunks USING (doc_id) WHERE contains(text, sentence) GROUP BY ALL
)
SELECT chunk_size, overlap, count(text) AS n_chunks, count(*) FILTER (text = '') AS n_empty,
       coalesce(sum(length(text)), 0)::BIGINT AS total_chars,
       (SELECT count(*) FROM series) AS n_series, coalesce(max(n_whole), 0) AS n_series_whole
FROM chunk_settings
LEFT JOIN text_chunks USING (chunk_size, overlap)
LEFT JOIN whole USING (chunk_size, overlap)
GROUP BY chunk_size, overlap
