-- High Error Rate at as_of: last hour (no upper bound), rate as a float rounded half-even to 2 decimals.
WITH w AS (
  SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE status_code >= 400) AS errors
  FROM request_log WHERE timestamp >= TIMESTAMP '$as_of' - INTERVAL 1 HOUR
), r AS (SELECT total, errors, CAST(printf('%.2f', CAST(errors AS DOUBLE) * 100.0 / total) AS DOUBLE) AS rate FROM w WHERE total > 0)
SELECT TIMESTAMP '$as_of' AS evaluated_at, '🚨 CRITICAL' AS level, 'High Error Rate' AS rule,
       'Error rate is ' || regexp_replace(printf('%.2f', rate), '(\.[0-9])0$', '\1') || '% in the last hour (' ||
       errors || '/' || total || ' requests). Threshold: 5.0%' AS message
FROM r WHERE rate > 5.0
