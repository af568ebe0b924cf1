-- uses: annual_reports
SELECT later.*, earlier.doc_id AS prior_doc_id
FROM annual_reports later JOIN annual_reports earlier
  ON later.cik = earlier.cik AND later.doc_year = earlier.doc_year + 1
