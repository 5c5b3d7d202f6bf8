-- Per clock hour and endpoint: requests, exact mean (1 decimal), max, continuous p95/p99.
WITH g AS (
  SELECT date_trunc('hour', timestamp) AS hour, endpoint, COUNT(*) AS requests,
         SUM(CAST(response_time_ms AS HUGEINT)) AS s, MAX(response_time_ms) AS max_response_ms,
         quantile_cont(response_time_ms, 0.95) AS p95, quantile_cont(response_time_ms, 0.99) AS p99
  FROM request_log GROUP BY 1, 2
)
SELECT hour, endpoint, requests,
       SIGN(s) * CAST((20 * ABS(s) + requests) // (2 * requests) AS DOUBLE) / 10 AS avg_response_ms,
       max_response_ms, ROUND(p95, 2) AS p95_response_ms, ROUND(p99, 2) AS p99_response_ms
FROM g ORDER BY hour, endpoint
