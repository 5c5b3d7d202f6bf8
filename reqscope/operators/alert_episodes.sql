-- Firing periods of the default rules: runs of consecutive minute ticks of the brute-force replay.
WITH history AS (
WITH b AS (SELECT date_trunc('minute', MIN(timestamp)) AS lo, date_trunc('minute', MAX(timestamp)) AS hi FROM request_log),
ticks AS (SELECT unnest(generate_series(lo + INTERVAL 1 MINUTE, hi + INTERVAL 60 MINUTE, INTERVAL 1 MINUTE)) AS t FROM b),
h AS (
  SELECT k.t, l.endpoint, l.status_code, l.response_time_ms
  FROM ticks k JOIN request_log l ON l.timestamp >= k.t - INTERVAL 1 HOUR AND l.timestamp < k.t
), q AS (
  SELECT k.t, COUNT(*) FILTER (WHERE l.status_code >= 500) AS c
  FROM ticks k JOIN request_log l ON l.timestamp >= k.t - INTERVAL 15 MINUTE AND l.timestamp < k.t GROUP BY k.t
), r1 AS (
  SELECT t, COUNT(*) AS total, COUNT(*) FILTER (WHERE status_code >= 400) AS errors FROM h GROUP BY t
), a1 AS (
  SELECT t, total, errors, CAST(printf('%.2f', CAST(errors AS DOUBLE) * 100.0 / total) AS DOUBLE) AS rate FROM r1
), p AS (
  SELECT t, endpoint, ROUND(quantile_cont(response_time_ms, 0.95), 2) AS p95 FROM h GROUP BY t, endpoint
)
SELECT t AS evaluated_at, '🚨 CRITICAL' AS level, 'High Error Rate' AS rule,
       'Error rate is ' || regexp_replace(printf('%.2f', rate), '(\.[0-9])0$', '\1') || '% in the last hour (' ||
       errors || '/' || total || ' requests). Threshold: 5.0%' AS message
FROM a1 WHERE rate > 5.0
UNION ALL
SELECT t, '⚠️ WARNING', 'High P95 Response Time',
       'Slow endpoints detected (P95 > 1000ms): ' ||
       string_agg(endpoint || ' (' || CAST(trunc(p95) AS BIGINT) || 'ms)', ', ' ORDER BY p95 DESC, endpoint ASC)
FROM p WHERE p95 > 1000 GROUP BY t
UNION ALL
SELECT t, '🚨 CRITICAL', 'Server Error Spike', c || ' server errors (5xx) detected in the last 15 minutes. Threshold: 10'
FROM q WHERE c > 10
), marked AS (
  SELECT rule, level, evaluated_at,
         CASE WHEN LAG(evaluated_at) OVER (PARTITION BY rule ORDER BY evaluated_at) IS NULL
                OR evaluated_at - LAG(evaluated_at) OVER (PARTITION BY rule ORDER BY evaluated_at) > INTERVAL 1 MINUTE
              THEN 1 ELSE 0 END AS s
  FROM history
), numbered AS (
  SELECT *, SUM(s) OVER (PARTITION BY rule ORDER BY evaluated_at ROWS UNBOUNDED PRECEDING) AS episode FROM marked
)
SELECT rule, level, MIN(evaluated_at) AS first_tick, MAX(evaluated_at) AS last_tick, COUNT(*) AS ticks
FROM numbered GROUP BY rule, level, episode ORDER BY first_tick, rule
