-- DuckDB reads NaN, Infinity and trailing commas as JSON, so those are refused by pattern.
WITH unfenced AS (
    SELECT DISTINCT *, regexp_replace(
               if(contains(content, '```'),
                  regexp_replace(split_part(content, '```', 2), '^json', ''), content),
               '^<space>+|<space>+$', '', 'g') AS text
    FROM model_replies
), checked AS (
    SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
                  regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
              THEN text::JSON END AS reply
    FROM unfenced
), valued AS (
    SELECT *, if(json_type(reply) = 'ARRAY', reply, reply -> '$.value') AS value FROM checked
)
SELECT * EXCLUDE (text, reply, value),
       CASE WHEN reply IS NULL THEN 'failed'
            WHEN json_type(reply) IN ('ARRAY', 'OBJECT') THEN 'ok'
            ELSE 'invalid_reply' END AS status,
       CASE WHEN value IS NULL OR json_type(value) = 'NULL' THEN 'none'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(value, '"[+-]?[0-9]+(\.[0-9]+)?"') THEN 'number'
            WHEN json_type(value) = 'ARRAY'
             AND list_has_all(['VARCHAR'], json_type(value, '$[*]')) THEN 'labels'
            ELSE 'other' END AS value_type,
       CASE value_type WHEN 'number' THEN (value ->> '$')::DOUBLE END AS value_num,
       CASE value_type WHEN 'labels' THEN value ->> '$[*]' END AS labels,
       CASE json_type(reply, '$.source_text') WHEN 'VARCHAR' THEN reply ->> '$.source_text' END
           AS source_text
FROM valued
