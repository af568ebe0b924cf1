-- uses: distinct_requests, filing_identities
SELECT DISTINCT ON (request_id) request_id,
       CASE WHEN landed_at <= requested_at THEN 'ready' WHEN landed_at > requested_at THEN 'waited'
            ELSE 'expired' END AS status,
       doc_id,
       CASE status WHEN 'ready' THEN 0
            WHEN 'waited' THEN (epoch_us(landed_at) - epoch_us(requested_at)) // 1000000 END
           AS wait_seconds
FROM distinct_requests r LEFT JOIN filing_identities f
  ON f.entity = r.entity AND f.doc_year = r.doc_year
 AND landed_at <= requested_at + INTERVAL 168 HOURS
ORDER BY landed_at, doc_id
