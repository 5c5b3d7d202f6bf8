-- Share of all stored requests that are errors (status >= 400), exact half-up rounding.
WITH t AS (
  SELECT COUNT(*) AS total_requests,
         CAST(SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS total_errors
  FROM request_log
)
SELECT total_requests, total_errors,
       CASE WHEN total_requests = 0 THEN NULL
            ELSE CAST((20000 * CAST(total_errors AS HUGEINT) + total_requests) // (2 * total_requests) AS DOUBLE) / 100 END
         AS error_rate_pct
FROM t
