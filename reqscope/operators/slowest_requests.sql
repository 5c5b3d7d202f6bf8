-- Three slowest requests per endpoint, ties by lower log_id.
WITH r AS (
  SELECT log_id, timestamp, endpoint, method, status_code, response_time_ms,
         ROW_NUMBER() OVER (PARTITION BY endpoint ORDER BY response_time_ms DESC, log_id ASC) AS rank
  FROM request_log
)
SELECT log_id, timestamp, endpoint, method, status_code, response_time_ms, CAST(rank AS BIGINT) AS rank
FROM r WHERE rank <= 3 ORDER BY endpoint, rank
