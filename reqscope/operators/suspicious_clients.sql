-- Addresses with more rejected requests than the day's mean and two sample deviations.
WITH c AS (
  SELECT CAST(timestamp AS DATE) AS day, ip_address, COUNT(*) AS requests, COUNT(*) FILTER (status_code BETWEEN 400 AND 499) AS rejected,
         COUNT(DISTINCT endpoint) FILTER (status_code BETWEEN 400 AND 499) AS endpoints,
         COUNT(DISTINCT user_id) FILTER (status_code BETWEEN 400 AND 499 AND user_id NOT IN ('', 'NaN')) AS users,
         MIN(timestamp) FILTER (status_code BETWEEN 400 AND 499) AS first_rejected_at,
         MAX(timestamp) FILTER (status_code BETWEEN 400 AND 499) AS last_rejected_at
  FROM request_log WHERE ip_address NOT IN ('', 'NaN') GROUP BY ALL
)
SELECT c.* FROM c JOIN (SELECT day, AVG(rejected) + 2 * STDDEV_SAMP(rejected) AS most FROM c GROUP BY day) USING (day) WHERE rejected > most
