-- Error percentage over [start, end], both ends included, with its health band.
WITH t AS (
  SELECT COUNT(*) AS n, SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) AS e
  FROM request_log WHERE timestamp BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end'
), r AS (
  SELECT CASE WHEN n = 0 THEN NULL ELSE CAST((20000 * CAST(e AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 END AS error_rate FROM t
)
SELECT error_rate,
       CASE WHEN error_rate IS NULL THEN NULL WHEN error_rate >= 5 THEN 'red' WHEN error_rate >= 3 THEN 'yellow' ELSE 'green' END AS band
FROM r
