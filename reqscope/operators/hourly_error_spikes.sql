-- Hours whose error count exceeds mean + 1 sample sigma; spike above mean + 2 sigma; top 20.
WITH h AS (
  SELECT date_trunc('hour', timestamp) AS hour, COUNT(*) AS total_requests,
         CAST(SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS error_count
  FROM request_log GROUP BY 1
), s AS (
  SELECT AVG(error_count) AS m, STDDEV_SAMP(error_count) AS sd, SUM(error_count) AS tot, COUNT(*) AS hours FROM h
)
SELECT h.hour, h.total_requests, h.error_count,
       CAST((20000 * CAST(h.error_count AS HUGEINT) + h.total_requests) // (2 * h.total_requests) AS DOUBLE) / 100 AS error_rate_pct,
       CAST((20 * CAST(s.tot AS HUGEINT) + s.hours) // (2 * s.hours) AS DOUBLE) / 10 AS avg_hourly_errors,
       CASE WHEN h.error_count > s.m + 2 * s.sd THEN '🚨 SPIKE' ELSE '⚠️  WARNING' END AS alert_status
FROM h, s
WHERE h.error_count > s.m + s.sd
ORDER BY h.error_count DESC, h.hour ASC
LIMIT 20
