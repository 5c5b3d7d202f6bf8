-- The alert-log lines of one pass of the default rules at as_of.
WITH w1 AS (
  SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE status_code >= 400) AS errors
  FROM request_log WHERE timestamp >= TIMESTAMP '$as_of' - INTERVAL 1 HOUR
), r1 AS (SELECT total, errors, CAST(printf('%.2f', CAST(errors AS DOUBLE) * 100.0 / total) AS DOUBLE) AS rate FROM w1 WHERE total > 0),
a1 AS (
  SELECT 1 AS position, '🚨 CRITICAL' AS level, 'High Error Rate' AS rule,
         'Error rate is ' || regexp_replace(printf('%.2f', rate), '(\.[0-9])0$', '\1') || '% in the last hour (' ||
         errors || '/' || total || ' requests). Threshold: 5.0%' AS message
  FROM r1 WHERE rate > 5.0
), p AS (
  SELECT endpoint, ROUND(quantile_cont(response_time_ms, 0.95), 2) AS p95
  FROM request_log WHERE timestamp >= TIMESTAMP '$as_of' - INTERVAL 1 HOUR GROUP BY endpoint
), a2 AS (
  SELECT 2 AS position, '⚠️ WARNING' AS level, 'High P95 Response Time' AS rule,
         'Slow endpoints detected (P95 > 1000ms): ' ||
         string_agg(endpoint || ' (' || CAST(trunc(p95) AS BIGINT) || 'ms)', ', ' ORDER BY p95 DESC, endpoint ASC) AS message
  FROM p WHERE p95 > 1000 HAVING COUNT(*) > 0
), w3 AS (
  SELECT COUNT(*) FILTER (WHERE status_code >= 500) AS c
  FROM request_log WHERE timestamp >= TIMESTAMP '$as_of' - INTERVAL 15 MINUTE
), a3 AS (
  SELECT 3 AS position, '🚨 CRITICAL' AS level, 'Server Error Spike' AS rule,
         c || ' server errors (5xx) detected in the last 15 minutes. Threshold: 10' AS message
  FROM w3 WHERE c > 10
), a AS (
  SELECT ROW_NUMBER() OVER (ORDER BY position) AS k, * FROM (SELECT * FROM a1 UNION ALL SELECT * FROM a2 UNION ALL SELECT * FROM a3)
)
SELECT CAST(2 * k - 1 AS BIGINT) AS line_no, '[' || strftime(TIMESTAMP '$as_of', '%Y-%m-%d %H:%M:%S') || '] ' || level || ' | ' || rule AS line FROM a
UNION ALL
SELECT CAST(2 * k AS BIGINT), '  → ' || message FROM a
ORDER BY line_no
