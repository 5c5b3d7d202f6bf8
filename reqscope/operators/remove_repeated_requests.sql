-- One row per set of requests that agree in all columns but log_id.
SELECT MIN(log_id) AS log_id, timestamp, endpoint, method, status_code, response_time_ms, error_type, user_id, ip_address, COUNT(*) AS copies
FROM request_log
GROUP BY timestamp, endpoint, method, status_code, response_time_ms, error_type, user_id, ip_address
