-- Standard reason phrase per request by status code.
SELECT log_id, status_code,
       CASE status_code WHEN 400 THEN 'Bad Request' WHEN 401 THEN 'Unauthorized' WHEN 403 THEN 'Forbidden'
                        WHEN 404 THEN 'Not Found' WHEN 500 THEN 'Internal Server Error'
                        WHEN 502 THEN 'Bad Gateway' WHEN 503 THEN 'Service Unavailable' END AS error_label
FROM request_log
