-- uses: align_year_series, find_anchor_sentences
WITH series AS (
    SELECT doc_id, chunk_id, sentence_no, min(obs_year) AS low, max(obs_year) AS high
    FROM align_year_series ANTI JOIN find_anchor_sentences USING (doc_id, chunk_id, sentence_no)
    GROUP BY ALL
)
SELECT trim(regexp_replace(lower(regexp_replace(sentence, pattern, ' ', 'g')), '[^a-z]+', ' ', 'g'))
           AS wording,
       count(*) AS n_sentences, count(DISTINCT s.doc_id) AS n_docs,
       count(DISTINCT p.cik) AS n_companies, min(low) AS first_year, max(high) AS last_year,
       first(sentence ORDER BY s.doc_id, s.chunk_id, sentence_no) AS example,
       min(s.doc_id) AS doc_id, first(s.chunk_id ORDER BY s.doc_id, s.chunk_id) AS chunk_id
FROM series s
JOIN passage_sentences USING (doc_id, chunk_id, sentence_no)
JOIN passages p USING (doc_id, chunk_id), amount_pattern
GROUP BY 1
