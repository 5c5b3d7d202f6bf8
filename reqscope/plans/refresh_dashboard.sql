-- The four dashboard stats over [start, end] with their health bands.
WITH t AS (
  SELECT COUNT(*) AS n, SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) AS e,
         SUM(CAST(response_time_ms AS HUGEINT)) AS l, COUNT(*) FILTER (WHERE status_code >= 500) AS s
  FROM request_log WHERE timestamp BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end'
), r AS (
  SELECT n, CASE WHEN n = 0 THEN NULL ELSE CAST((20000 * CAST(e AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 END AS rate,
         CASE WHEN n = 0 THEN NULL ELSE SIGN(l) * CAST((2 * ABS(l) + n) // (2 * n) AS DOUBLE) END AS avg, s
  FROM t
)
SELECT n AS total_requests, rate AS error_rate,
       CASE WHEN rate IS NULL THEN NULL WHEN rate >= 5 THEN 'red' WHEN rate >= 3 THEN 'yellow' ELSE 'green' END AS error_rate_band,
       avg AS avg_response_ms,
       CASE WHEN avg IS NULL THEN NULL WHEN avg >= 1000 THEN 'red' WHEN avg >= 500 THEN 'yellow' ELSE 'green' END AS latency_band,
       s AS server_errors,
       CASE WHEN s >= 100 THEN 'red' WHEN s >= 50 THEN 'yellow' ELSE 'green' END AS server_error_band
FROM r
