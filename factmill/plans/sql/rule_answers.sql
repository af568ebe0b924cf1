-- uses: planned_tasks, assemble_contexts, find_anchor_sentences, align_year_series, known_labels
WITH numbers AS (
    SELECT DISTINCT ON (doc_id, obs_year, variable)
           doc_id, obs_year, variable, millions AS value_num, sentence AS source_text
    FROM retrieve_variable_hits
    JOIN find_anchor_sentences USING (doc_id, chunk_id, variable)
    JOIN align_year_series USING (doc_id, chunk_id, sentence_no)
    WHERE merged_rank <= 2
    ORDER BY merged_rank, sentence_no, pair_no
), names AS (
    SELECT doc_id, variable,
           list(label ORDER BY instr(lower(context), label), length(label)) AS labels
    FROM assemble_contexts JOIN known_labels USING (variable) JOIN variable_specs USING (variable)
    WHERE kind = 'categorical' AND contains(lower(context), label) GROUP BY ALL
)
SELECT doc_id, obs_year, variable, cik, doc_year, tag, ids, value_num, labels, source_text,
       CASE WHEN value_num IS NOT NULL THEN 'number' WHEN labels IS NOT NULL THEN 'labels'
            ELSE 'none' END AS value_type
FROM planned_tasks JOIN assemble_contexts USING (doc_id, variable)
LEFT JOIN numbers USING (doc_id, obs_year, variable) LEFT JOIN names USING (doc_id, variable)
