-- Server errors in [start, end], with its band.
WITH t AS (
  SELECT COUNT(*) FILTER (WHERE status_code >= 500) AS server_errors
  FROM request_log WHERE timestamp BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end'
)
SELECT server_errors,
       CASE WHEN server_errors >= 100 THEN 'red' WHEN server_errors >= 50 THEN 'yellow' ELSE 'green' END AS band
FROM t
