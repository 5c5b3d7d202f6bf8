-- Exact tail latency of each endpoint over every view's own range, from the requests themselves.
SELECT view_id, endpoint, COUNT(*) AS requests,
       ROUND(QUANTILE_CONT(response_time_ms, 0.95), 2) AS p95_response_ms,
       ROUND(QUANTILE_CONT(response_time_ms, 0.99), 2) AS p99_response_ms
FROM dashboard_views JOIN request_log ON timestamp BETWEEN range_start AND range_end
GROUP BY view_id, endpoint
