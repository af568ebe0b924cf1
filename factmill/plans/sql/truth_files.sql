-- Every truth file with its status, and its entries if it is usable.
WITH checked AS (
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
                  regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
              THEN body::JSON -> '$.ground_truth' END AS listed
    FROM doc_annotations
), opened AS (
    SELECT *, CASE json_type(listed) WHEN 'ARRAY' THEN listed -> '$[*]' END AS entries FROM checked
)
SELECT file_id, doc_id, entries,
       CASE WHEN entries IS NULL THEN 'unusable'
            WHEN row_number() OVER (PARTITION BY doc_id, entries IS NULL
                                    ORDER BY saved_at DESC, file_id DESC) = 1 THEN 'current'
            ELSE 'superseded' END AS status
FROM opened
