-- uses: label_sides
SELECT variable, label, count(*) FILTER (list_contains(common, label)) AS n_both,
       count(*) FILTER (list_contains(extra, label)) AS n_extra,
       count(*) FILTER (list_contains(missing, label)) AS n_missed,
       n_both / nullif(n_both + n_extra, 0) AS label_precision,
       n_both / nullif(n_both + n_missed, 0) AS label_recall
FROM (SELECT *, unnest(common || missing || extra) AS label FROM label_sides)
GROUP BY variable, label
