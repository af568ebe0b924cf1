-- uses: usable_documents as passages, find_anchor_sentences, align_year_series
SELECT DISTINCT ON (entity, variable, obs_year)
       entity, variable, obs_year, millions AS value_num, doc_id, doc_year
FROM find_anchor_sentences JOIN align_year_series USING (doc_id, sentence_no)
JOIN filing_identities USING (doc_id)
WHERE entity <> ''
ORDER BY doc_year DESC, landed_at DESC, doc_id DESC, sentence_no, pair_no
