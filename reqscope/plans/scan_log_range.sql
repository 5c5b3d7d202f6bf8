-- Rows of the stored table with start <= timestamp <= end.
SELECT * FROM request_log WHERE timestamp BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end'
