-- Per endpoint with errors: requests, errors, error percentage; worst first.
WITH g AS (
  SELECT endpoint, COUNT(*) AS total_requests,
         CAST(SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS errors
  FROM request_log GROUP BY endpoint
)
SELECT endpoint, total_requests, errors,
       CAST((20000 * CAST(errors AS HUGEINT) + total_requests) // (2 * total_requests) AS DOUBLE) / 100 AS error_rate_pct
FROM g WHERE errors > 0
ORDER BY error_rate_pct DESC, endpoint ASC
