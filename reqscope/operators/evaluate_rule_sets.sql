-- Every configured rule at as_of over timestamp >= as_of - lookback (no upper bound); firing rules only.
WITH rules AS (SELECT DISTINCT * FROM alert_rules),
w AS (
  SELECT r.rule_set, r.position, l.endpoint, l.status_code, l.response_time_ms
  FROM rules r JOIN request_log l ON l.timestamp >= TIMESTAMP '$as_of' - to_seconds(r.lookback_seconds)
), c AS (
  SELECT rule_set, position, COUNT(*) AS n, COUNT(*) FILTER (WHERE status_code >= 400) AS e,
         COUNT(*) FILTER (WHERE status_code >= 500) AS s
  FROM w GROUP BY rule_set, position
), p AS (
  SELECT rule_set, position, endpoint, ROUND(quantile_cont(response_time_ms, 0.95), 2) AS p95
  FROM w GROUP BY rule_set, position, endpoint
), pd AS (
  SELECT p.rule_set, p.position, MAX(p95) AS max_p95,
         string_agg(CASE WHEN p95 > r.threshold THEN endpoint || ' (' || CAST(trunc(p95) AS BIGINT) || 'ms)' END, ', '
                    ORDER BY p95 DESC, endpoint ASC) AS detail
  FROM p JOIN rules r USING (rule_set, position) GROUP BY p.rule_set, p.position
), v AS (
  SELECT r.rule_set, r.position, r.rule, r.level, r.threshold, r.metric,
         CASE r.metric
           WHEN 'error_rate_pct' THEN CASE WHEN c.n > 0 THEN CAST(printf('%.2f', CAST(c.e AS DOUBLE) * 100.0 / c.n) AS DOUBLE) END
           WHEN 'p95_response_ms' THEN pd.max_p95
           WHEN 'server_error_count' THEN CAST(COALESCE(c.s, 0) AS DOUBLE)
         END AS metric_value, pd.detail
  FROM rules r LEFT JOIN c USING (rule_set, position) LEFT JOIN pd USING (rule_set, position)
)
SELECT rule_set, position, rule, level, metric_value,
       CASE WHEN metric = 'p95_response_ms' THEN detail END AS detail
FROM v WHERE metric_value > threshold ORDER BY rule_set, position
