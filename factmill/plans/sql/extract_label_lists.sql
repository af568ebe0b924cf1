-- uses: known_labels
SELECT doc_id, chunk_id, variable,
       string_agg(label, '|' ORDER BY instr(lower(text), label), length(label)) AS labels,
       count(*)::INT AS n_labels
FROM passages JOIN known_labels ON contains(lower(text), label) GROUP BY ALL
