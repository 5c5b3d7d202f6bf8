-- High P95 Response Time at as_of: endpoints whose exact p95 over the last hour exceeds 1000 ms.
WITH p AS (
  SELECT endpoint, ROUND(quantile_cont(response_time_ms, 0.95), 2) AS p95
  FROM request_log WHERE timestamp >= TIMESTAMP '$as_of' - INTERVAL 1 HOUR GROUP BY endpoint
), s AS (SELECT * FROM p WHERE p95 > 1000)
SELECT TIMESTAMP '$as_of' AS evaluated_at, '⚠️ WARNING' AS level, 'High P95 Response Time' AS rule,
       'Slow endpoints detected (P95 > 1000ms): ' ||
       string_agg(endpoint || ' (' || CAST(trunc(p95) AS BIGINT) || 'ms)', ', ' ORDER BY p95 DESC, endpoint ASC) AS message
FROM s HAVING COUNT(*) > 0
