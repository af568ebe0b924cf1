-- uses: filing_passages as passages, variable_texts as queries, queries_of_every_document as asked
-- uses: passage_buckets as passage_terms, query_buckets as query_terms
-- uses: own_document_scores as query_scores, replayed_answers as answers, verdicts
SELECT doc_id, obs_year, variable, cik AS entity, doc_year, ids, attempts, value_num,
       if(labels = [], '', array_to_string(labels, '|')) AS value_labels,
       is_match, relative_error, jaccard, error
FROM verdicts
