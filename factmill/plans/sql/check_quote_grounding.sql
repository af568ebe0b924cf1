-- uses: logged_answers, filing_sections
WITH texts AS (
    SELECT doc_id, trim(regexp_replace(lower(text), '<space>+', ' ', 'g')) AS text
    FROM (SELECT doc_id, text FROM passages UNION ALL SELECT doc_id, text FROM filing_sections)
), quoted AS (
    SELECT *, trim(regexp_replace(lower(coalesce(source_text, '')), '<space>+', ' ', 'g')) AS quote
    FROM logged_answers WHERE outcome = 'ok'
)
SELECT run_id, q.doc_id, obs_year, variable,
       count(*) FILTER (quote <> '' AND contains(text, quote)) AS n_places,
       CASE WHEN quote = '' THEN 'no_quote' WHEN count(t.doc_id) = 0 THEN 'no_document'
            WHEN n_places > 0 THEN 'found' ELSE 'not_found' END AS verdict
FROM quoted q LEFT JOIN texts t ON t.doc_id = q.doc_id
GROUP BY run_id, q.doc_id, obs_year, variable, quote
