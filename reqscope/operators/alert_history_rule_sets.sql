-- Every configured rule replayed at every whole minute t over t - lookback <= timestamp < t.
-- Counts: differences of cumulative per-minute counts on a dense minute grid; p95: brute-force join of ticks and rows.
WITH rules AS (SELECT DISTINCT * FROM alert_rules),
b AS (SELECT date_trunc('minute', MIN(timestamp)) AS lo, date_trunc('minute', MAX(timestamp)) AS hi FROM request_log),
ticks AS (
  SELECT unnest(generate_series(lo + INTERVAL 1 MINUTE, hi + to_seconds((SELECT MAX(lookback_seconds) FROM rules)), INTERVAL 1 MINUTE)) AS t FROM b
),
per_minute AS (
  SELECT date_trunc('minute', timestamp) AS m, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE status_code >= 400) AS e, COUNT(*) FILTER (WHERE status_code >= 500) AS sv
  FROM request_log GROUP BY 1
),
grid AS (
  SELECT g.m, SUM(COALESCE(p.n, 0)) OVER w AS cn, SUM(COALESCE(p.e, 0)) OVER w AS ce, SUM(COALESCE(p.sv, 0)) OVER w AS cs
  FROM (SELECT unnest(generate_series(lo - to_seconds((SELECT MAX(lookback_seconds) FROM rules)) - INTERVAL 1 MINUTE,
                                      hi + to_seconds((SELECT MAX(lookback_seconds) FROM rules)), INTERVAL 1 MINUTE)) AS m FROM b) g
  LEFT JOIN per_minute p ON p.m = g.m
  WINDOW w AS (ORDER BY g.m ROWS UNBOUNDED PRECEDING)
),
spans AS (SELECT DISTINCT lookback_seconds FROM rules WHERE metric IN ('error_rate_pct', 'server_error_count')),
c AS (
  SELECT s.lookback_seconds, k.t, hi.cn - lo.cn AS n, hi.ce - lo.ce AS e, hi.cs - lo.cs AS sv
  FROM spans s CROSS JOIN ticks k
  JOIN grid hi ON hi.m = k.t - INTERVAL 1 MINUTE
  JOIN grid lo ON lo.m = k.t - to_seconds(s.lookback_seconds) - INTERVAL 1 MINUTE
),
pspans AS (SELECT DISTINCT lookback_seconds FROM rules WHERE metric = 'p95_response_ms'),
p AS (
  SELECT s.lookback_seconds, k.t, l.endpoint, ROUND(quantile_cont(l.response_time_ms, 0.95), 2) AS p95
  FROM pspans s CROSS JOIN ticks k
  JOIN request_log l ON l.timestamp >= k.t - to_seconds(s.lookback_seconds) AND l.timestamp < k.t
  GROUP BY s.lookback_seconds, k.t, l.endpoint
),
pm AS (SELECT lookback_seconds, t, MAX(p95) AS v FROM p GROUP BY lookback_seconds, t),
v AS (
  SELECT r.rule_set, r.position, c.t, r.rule, r.level, r.threshold,
         CASE WHEN r.metric = 'error_rate_pct' THEN CAST(printf('%.2f', CAST(c.e AS DOUBLE) * 100.0 / c.n) AS DOUBLE)
              ELSE CAST(c.sv AS DOUBLE) END AS metric_value
  FROM rules r JOIN c USING (lookback_seconds) WHERE r.metric IN ('error_rate_pct', 'server_error_count') AND c.n > 0
  UNION ALL
  SELECT r.rule_set, r.position, pm.t, r.rule, r.level, r.threshold, pm.v
  FROM rules r JOIN pm USING (lookback_seconds) WHERE r.metric = 'p95_response_ms'
)
SELECT rule_set, position, t AS evaluated_at, rule, level, metric_value
FROM v WHERE metric_value > threshold ORDER BY rule_set, position, evaluated_at
