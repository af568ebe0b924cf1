-- uses: known_labels, consecutive_reports
WITH named AS (
    SELECT DISTINCT doc_id, variable, label
    FROM passages JOIN known_labels ON contains(lower(text), label)
), later AS (
    SELECT r.*, variable, label FROM consecutive_reports r JOIN named n ON n.doc_id = r.doc_id
), earlier AS (
    SELECT r.*, variable, label FROM consecutive_reports r JOIN named n ON n.doc_id = r.prior_doc_id
)
SELECT cik, doc_year AS year, variable, label, direction, doc_id, prior_doc_id
FROM (SELECT *, 'added' AS direction FROM (FROM later EXCEPT FROM earlier)
      UNION ALL
      SELECT *, 'dropped' FROM (FROM earlier EXCEPT FROM later))
