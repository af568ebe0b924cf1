-- uses: amount_pattern
WITH found AS (
    SELECT doc_id, chunk_id, unnest(range(len(amounts)))::INT AS amount_no,
           unnest(amounts) AS amount_text
    FROM (SELECT *, regexp_extract_all(text, pattern) AS amounts FROM passages, amount_pattern)
)
SELECT *, (regexp_replace(amount_text, '[^0-9.]', '', 'g')::DECIMAL(30, 9)
           * if(amount_text ILIKE '%billion', 1000, 1)
           * if(amount_text LIKE '$(%', -1, 1))::VARCHAR::DOUBLE AS millions
FROM found
