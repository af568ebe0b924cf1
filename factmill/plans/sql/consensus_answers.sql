-- uses: logged_answers
WITH votes AS (
    SELECT doc_id, obs_year, variable, kind, value_num,
           list_sort(list_distinct(list_transform(labels, lambda label:
               regexp_replace(lower(label), '^<space>+|<space>+$', '', 'g')))) AS named,
           count(*) OVER (PARTITION BY doc_id, obs_year, variable) AS n_votes
    FROM logged_answers JOIN variable_specs USING (variable)
    WHERE (kind, value_type) IN (('numeric', 'number'), ('categorical', 'labels'))
), majorities AS (
    SELECT doc_id, obs_year, variable, list(label ORDER BY label) AS agreed
    FROM (SELECT doc_id, obs_year, variable, label
          FROM (SELECT *, unnest(named) AS label FROM votes)
          GROUP BY ALL HAVING 2 * count(*) > max(n_votes))
    GROUP BY ALL
)
(SELECT DISTINCT ON (doc_id, obs_year, variable) doc_id, obs_year, variable, n_votes,
        count(*) AS n_agree, value_num, NULL::VARCHAR AS value_labels
 FROM votes WHERE kind = 'numeric'
 GROUP BY doc_id, obs_year, variable, n_votes, value_num ORDER BY n_agree DESC, value_num)
UNION ALL
SELECT doc_id, obs_year, variable, n_votes, count(*) FILTER (named = coalesce(agreed, [])), NULL,
       coalesce(array_to_string(agreed, '|'), '')
FROM votes LEFT JOIN majorities USING (doc_id, obs_year, variable) WHERE kind = 'categorical'
GROUP BY doc_id, obs_year, variable, n_votes, agreed
