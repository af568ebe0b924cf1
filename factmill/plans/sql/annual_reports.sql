-- uses: report_heads
SELECT cik, doc_year, min(doc_id) AS doc_id FROM report_heads WHERE cik IS NOT NULL GROUP BY ALL
