-- Runs of neighbouring hours whose error count exceeds mean + 2 sample sigma.
WITH h AS (
  SELECT date_trunc('hour', timestamp) AS hour, COUNT(*) AS n, COUNT(*) FILTER (status_code >= 400) AS e FROM request_log GROUP BY 1
), spikes AS (
  SELECT * FROM h WHERE e > (SELECT AVG(e) + 2 * STDDEV_SAMP(e) FROM h)
), starts AS (
  SELECT hour AS started_at FROM spikes WHERE hour - INTERVAL 1 HOUR NOT IN (SELECT hour FROM spikes)
), hours AS (
  SELECT spikes.*, (SELECT MAX(started_at) FROM starts WHERE started_at <= hour) AS started_at FROM spikes
), failed AS (
  SELECT started_at, endpoint, user_id FROM request_log JOIN hours ON date_trunc('hour', timestamp) = hour WHERE status_code >= 400
), worst AS (
  SELECT started_at, endpoint, COUNT(*) AS n, ROW_NUMBER() OVER (PARTITION BY started_at ORDER BY COUNT(*) DESC, endpoint) AS place
  FROM failed GROUP BY started_at, endpoint
), users AS (
  SELECT started_at, COUNT(DISTINCT user_id) FILTER (user_id NOT IN ('', 'NaN')) AS n FROM failed GROUP BY started_at
)
SELECT started_at, MAX(hour) + INTERVAL 1 HOUR AS ended_at, COUNT(*) AS spike_hours, CAST(SUM(hours.n) AS BIGINT) AS total_requests,
       CAST(SUM(e) AS BIGINT) AS errors,
       CAST((20000 * CAST(SUM(e) AS HUGEINT) + SUM(hours.n)) // (2 * SUM(hours.n)) AS DOUBLE) / 100 AS error_rate_pct,
       ANY_VALUE(users.n) AS affected_users,
       ANY_VALUE(worst.endpoint) AS worst_endpoint, ANY_VALUE(worst.n) AS worst_endpoint_errors
FROM hours JOIN worst USING (started_at) JOIN users USING (started_at) WHERE place = 1
GROUP BY started_at
