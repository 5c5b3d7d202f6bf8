-- Hourly rollup: requests and latency sum per (hour, endpoint, status, error type).
SELECT date_trunc('hour', timestamp) AS bucket_start, endpoint, status_code, error_type,
       COUNT(*) AS requests, CAST(SUM(response_time_ms) AS BIGINT) AS latency_sum
FROM request_log GROUP BY 1, 2, 3, 4
