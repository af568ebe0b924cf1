-- uses: truth_values, passages_and_filing_chunks as passages, align_year_series
WITH labelled AS (
    SELECT *, list_filter(
               list_transform(labels, lambda l: regexp_replace(lower(l), '^<space>+|<space>+$', '', 'g')),
               lambda l: l <> '') AS wanted
    FROM truth_values SEMI JOIN passages USING (doc_id)
    WHERE value_type = 'number' OR len(wanted) > 0
), support AS (
    SELECT doc_id, obs_year, variable, chunk_id
    FROM labelled JOIN align_year_series USING (doc_id, obs_year)
    WHERE if(value_num = 0, millions = 0, abs(millions - value_num) / abs(value_num) <= 0.01)
    UNION
    SELECT doc_id, obs_year, variable, chunk_id FROM labelled JOIN passages USING (doc_id)
    WHERE list_bool_and(list_transform(wanted, lambda l: contains(lower(text), l)))
), found AS (
    SELECT doc_id, obs_year, variable, list(chunk_id ORDER BY chunk_id) AS ids
    FROM support GROUP BY ALL
)
SELECT doc_id, obs_year, variable, coalesce(array_to_string(ids, ','), '') AS found_ids,
       CASE WHEN ids IS NULL THEN 'unsupported'
            WHEN coalesce(len(cited), 0) = 0 THEN 'filled'
            WHEN list_has_any(cited, ids) THEN 'confirmed'
            ELSE 'miscited' END AS verdict
FROM labelled LEFT JOIN found USING (doc_id, obs_year, variable)
