-- uses: truth_values, active_variables, amount_pattern
WITH wording AS (
    SELECT variable, unnest(['system_msg', 'template', 'hint_early', 'hint_late']) AS place,
           unnest([system_msg, template, hint_early, hint_late]) AS text
    FROM active_variables
    UNION ALL
    SELECT variable, 'queries', query_text
    FROM variable_queries JOIN active_variables USING (variable)
), checked AS (
    SELECT *,
           list_transform(regexp_extract_all(text, '[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?')
                              || regexp_extract_all(text, pattern),
               lambda found: (regexp_replace(found, '[^0-9.]', '', 'g')::DECIMAL(30, 9)
                              * if(found ILIKE '%billion', 1000, 1))::VARCHAR::DOUBLE) AS figures,
           list_transform(labels, lambda label:
               regexp_replace(lower(label), '^<space>+|<space>+$', '', 'g')) AS names
    FROM truth_values JOIN wording USING (variable), amount_pattern
    WHERE text IS NOT NULL AND value_type IN ('number', 'labels')
)
SELECT variable, place, count(DISTINCT (doc_id, obs_year)) AS n_labelled,
       count(DISTINCT (doc_id, obs_year)) FILTER (
           value_num <> 0 AND list_contains(figures, abs(value_num))
           OR list_filter(names, lambda name: name <> '' AND contains(lower(text), name)) <> []
       ) AS n_leaked
FROM checked GROUP BY variable, place
