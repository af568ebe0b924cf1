-- Every filing with its normalised company id, its year and the position of its split.
SELECT *,
       coalesce(ltrim(cik, '0'), '') AS entity,
       CASE WHEN year IS NULL THEN 2006
            WHEN regexp_full_match(year, ' *[0-9]{4} *') THEN trim(year)::INT END AS doc_year,
       CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 WHEN 'test' THEN 2 ELSE 3 END
           AS split_ord
FROM filings
