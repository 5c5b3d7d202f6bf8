-- Number of requests in [start, end].
SELECT COUNT(*) AS total_requests FROM request_log WHERE timestamp BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end'
