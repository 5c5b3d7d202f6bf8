-- Server Error Spike at as_of: more than 10 server errors in the last 15 minutes (no upper bound).
WITH w AS (
  SELECT COUNT(*) FILTER (WHERE status_code >= 500) AS c
  FROM request_log WHERE timestamp >= TIMESTAMP '$as_of' - INTERVAL 15 MINUTE
)
SELECT TIMESTAMP '$as_of' AS evaluated_at, '🚨 CRITICAL' AS level, 'Server Error Spike' AS rule,
       c || ' server errors (5xx) detected in the last 15 minutes. Threshold: 10' AS message
FROM w WHERE c > 10
