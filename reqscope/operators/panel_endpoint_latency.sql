-- Mean latency per endpoint in [start, end], whole ms, with its band; slowest first.
WITH g AS (
  SELECT endpoint, COUNT(*) AS n, SUM(CAST(response_time_ms AS HUGEINT)) AS s
  FROM request_log WHERE timestamp BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end' GROUP BY endpoint
), r AS (SELECT endpoint, SIGN(s) * CAST((2 * ABS(s) + n) // (2 * n) AS DOUBLE) AS avg_ms FROM g)
SELECT endpoint, avg_ms,
       CASE WHEN avg_ms >= 800 THEN 'red' WHEN avg_ms >= 400 THEN 'yellow' ELSE 'green' END AS band
FROM r ORDER BY avg_ms DESC, endpoint ASC
