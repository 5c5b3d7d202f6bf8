-- Dense ids 1..N by timestamp then old id; the old id kept as source_log_id.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY timestamp, log_id) AS BIGINT) AS log_id, timestamp, endpoint, method,
       status_code, response_time_ms, error_type, user_id, ip_address, log_id AS source_log_id
FROM request_log ORDER BY 1
