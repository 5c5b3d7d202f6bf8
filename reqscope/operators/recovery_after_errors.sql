-- Every failure with all its retries within 30 minutes.
WITH r AS (
  SELECT * FROM request_log WHERE user_id NOT IN ('', 'NaN')
), f AS (
  SELECT f.log_id, f.timestamp, f.endpoint, f.user_id, COUNT(t.log_id) AS retries, MIN(t.timestamp) FILTER (t.status_code < 400) AS success
  FROM r f LEFT JOIN r t ON t.user_id = f.user_id AND t.endpoint = f.endpoint AND t.method = f.method
    AND (t.timestamp, t.log_id) > (f.timestamp, f.log_id) AND t.timestamp <= f.timestamp + INTERVAL 30 MINUTE
  WHERE f.status_code >= 400 GROUP BY ALL
)
SELECT endpoint, COUNT(*) AS failures, COUNT(success) AS recovered, COUNT(*) FILTER (retries > 0 AND success IS NULL) AS still_failing,
       COUNT(*) FILTER (retries = 0) AS given_up, COUNT(DISTINCT user_id) AS affected_users,
       MEDIAN(epoch(success) - epoch(timestamp)) AS median_recovery_seconds
FROM f GROUP BY endpoint
