-- Per calendar day and endpoint: requests, errors, exact error percentage.
WITH g AS (
  SELECT CAST(timestamp AS DATE) AS day, endpoint, COUNT(*) AS total_requests,
         CAST(SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS errors
  FROM request_log GROUP BY 1, 2
)
SELECT day, endpoint, total_requests, errors,
       CAST((20000 * CAST(errors AS HUGEINT) + total_requests) // (2 * total_requests) AS DOUBLE) / 100 AS error_rate_pct
FROM g ORDER BY day, endpoint
