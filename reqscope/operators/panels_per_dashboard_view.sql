-- The four stats of every dashboard view over its own inclusive range (brute force join).
WITH j AS (
  SELECT v.view_id, COUNT(r.timestamp) AS n,
         SUM(CASE WHEN r.status_code >= 400 THEN 1 ELSE 0 END) AS e,
         COUNT(*) FILTER (WHERE r.status_code >= 500) AS s,
         SUM(CAST(r.response_time_ms AS HUGEINT)) AS l
  FROM dashboard_views v LEFT JOIN request_log r
    ON r.timestamp >= v.range_start AND r.timestamp <= v.range_end
  GROUP BY v.view_id
)
SELECT view_id, n AS total_requests,
       CASE WHEN n = 0 THEN NULL ELSE CAST((20000 * CAST(e AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 END AS error_rate,
       CASE WHEN n = 0 THEN NULL ELSE SIGN(l) * CAST((2 * ABS(l) + n) // (2 * n) AS DOUBLE) END AS avg_response_ms,
       s AS server_errors
FROM j ORDER BY view_id
