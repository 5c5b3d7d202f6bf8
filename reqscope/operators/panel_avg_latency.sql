-- Mean latency in [start, end], whole milliseconds half away from zero, with its band.
WITH t AS (
  SELECT COUNT(*) AS n, SUM(CAST(response_time_ms AS HUGEINT)) AS s
  FROM request_log WHERE timestamp BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end'
), r AS (
  SELECT CASE WHEN n = 0 THEN NULL ELSE SIGN(s) * CAST((2 * ABS(s) + n) // (2 * n) AS DOUBLE) END AS avg_response_ms FROM t
)
SELECT avg_response_ms,
       CASE WHEN avg_response_ms IS NULL THEN NULL WHEN avg_response_ms >= 1000 THEN 'red'
            WHEN avg_response_ms >= 500 THEN 'yellow' ELSE 'green' END AS band
FROM r
