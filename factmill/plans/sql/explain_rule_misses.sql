-- uses: rule_answers as answers, verdicts
SELECT DISTINCT ON (v.doc_id, v.obs_year, v.variable)
       v.doc_id, v.obs_year, v.variable, value_num AS extracted, expected_num AS expected,
       CASE WHEN s.chunk_id IS NULL THEN 'not_in_text'
            WHEN a.sentence IS NULL THEN 'other_wording'
            WHEN list_contains(split(ids, ','), s.chunk_id::VARCHAR) THEN 'shadowed'
            ELSE 'not_retrieved' END AS cause,
       s.chunk_id
FROM verdicts v
LEFT JOIN align_year_series s
  ON s.doc_id = v.doc_id AND s.obs_year = v.obs_year
 AND if(expected_num = 0, millions = 0, abs(millions - expected_num) / abs(expected_num) <= 0.01)
LEFT JOIN find_anchor_sentences a
  ON a.doc_id = s.doc_id AND a.chunk_id = s.chunk_id AND a.sentence_no = s.sentence_no
 AND a.variable = v.variable
WHERE kind = 'numeric' AND expected_num IS NOT NULL AND NOT is_match
ORDER BY list_position(['shadowed', 'not_retrieved', 'other_wording'], cause), s.chunk_id
