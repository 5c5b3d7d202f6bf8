-- Requests, server and client errors per calendar day with rows in [start, end].
SELECT CAST(timestamp AS DATE) AS time, COUNT(*) AS total_requests,
       COUNT(*) FILTER (WHERE status_code >= 500) AS server_errors,
       COUNT(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors
FROM request_log WHERE timestamp BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end'
GROUP BY 1 ORDER BY 1
