SELECT doc_id, chunk_id, length(text) AS n_chars,
       (sum(length(text)) OVER (PARTITION BY doc_id ORDER BY chunk_id) - length(text))::BIGINT
           AS char_start
FROM passages
