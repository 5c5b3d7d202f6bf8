-- Per calendar day: requests, server errors, client errors, exact mean latency (1 decimal).
WITH g AS (
  SELECT CAST(timestamp AS DATE) AS day, COUNT(*) AS total_requests,
         CAST(SUM(CASE WHEN status_code >= 500 THEN 1 ELSE 0 END) AS BIGINT) AS server_errors,
         CAST(SUM(CASE WHEN status_code BETWEEN 400 AND 499 THEN 1 ELSE 0 END) AS BIGINT) AS client_errors,
         SUM(CAST(response_time_ms AS HUGEINT)) AS s
  FROM request_log GROUP BY 1
)
SELECT day, total_requests, server_errors, client_errors,
       SIGN(s) * CAST((20 * ABS(s) + total_requests) // (2 * total_requests) AS DOUBLE) / 10 AS avg_response_ms
FROM g ORDER BY day
