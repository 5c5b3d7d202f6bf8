-- Visits: a user's requests with no more than 30 minutes between neighbours.
WITH g AS (
  SELECT *, COALESCE(timestamp - LAG(timestamp) OVER u > INTERVAL 30 MINUTE, TRUE) AS opens
  FROM request_log WHERE user_id NOT IN ('', 'NaN') WINDOW u AS (PARTITION BY user_id ORDER BY timestamp, log_id)
), s AS (
  SELECT *, SUM(CAST(opens AS INT)) OVER (PARTITION BY user_id ORDER BY timestamp, log_id ROWS UNBOUNDED PRECEDING) AS visit FROM g
)
SELECT user_id, MIN(timestamp) AS session_start, MAX(timestamp) AS session_end, COUNT(*) AS requests,
       COUNT(*) FILTER (status_code >= 400) AS errors, COUNT(DISTINCT endpoint) AS endpoints,
       LAST(status_code >= 400 ORDER BY timestamp, log_id) AS ended_in_error
FROM s GROUP BY user_id, visit
