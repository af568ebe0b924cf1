-- uses: label_sides
SELECT run_id, doc_id, obs_year, variable,
       coalesce(array_to_string(common, '|'), '') AS common_labels,
       coalesce(array_to_string(missing, '|'), '') AS missing_labels,
       coalesce(array_to_string(extra, '|'), '') AS extra_labels,
       len(common)::INT AS n_common, len(common || missing || extra)::INT AS n_union
FROM label_sides
