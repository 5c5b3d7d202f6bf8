-- Most frequent failures since as_of minus 24 hours (no upper bound); top 15.
SELECT endpoint, method, status_code, error_type, COUNT(*) AS occurrences,
       MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen
FROM request_log
WHERE status_code >= 400 AND timestamp >= TIMESTAMP '$as_of' - INTERVAL 24 HOUR
GROUP BY endpoint, method, status_code, error_type
ORDER BY occurrences DESC, endpoint ASC NULLS LAST, method ASC NULLS LAST, status_code ASC NULLS LAST, error_type ASC NULLS LAST
LIMIT 15
