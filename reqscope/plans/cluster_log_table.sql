-- The stored rows with their calendar date.
SELECT *, CAST(timestamp AS DATE) AS log_date FROM request_log
