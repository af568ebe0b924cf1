-- Each compared list of labels, divided by which side names them.
-- uses: verdicts
SELECT run_id, doc_id, obs_year, variable,
       list_sort(list_intersect(answered, expected)) AS common,
       list_sort(list_filter(expected, lambda label: NOT list_contains(answered, label)))
           AS missing,
       list_sort(list_filter(answered, lambda label: NOT list_contains(expected, label))) AS extra
FROM verdicts WHERE kind = 'categorical' AND error IS NULL
