-- Each endpoint's week before as_of against the week before that.
WITH w AS (
  SELECT endpoint, timestamp >= TIMESTAMP '$as_of' - INTERVAL 7 DAY AS now, COUNT(*) AS n, COUNT(*) FILTER (status_code >= 400) AS e,
         ROUND(QUANTILE_CONT(response_time_ms, 0.95), 2) AS p
  FROM request_log
  WHERE timestamp >= TIMESTAMP '$as_of' - INTERVAL 14 DAY AND timestamp < TIMESTAMP '$as_of'
  GROUP BY 1, 2
), r AS (SELECT *, CAST((20000 * CAST(e AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS rate FROM w)
SELECT endpoint, COALESCE(a.n, 0) AS requests, COALESCE(b.n, 0) AS previous_requests, a.rate AS error_rate_pct,
       b.rate AS previous_error_rate_pct, a.p AS p95_response_ms, b.p AS previous_p95_response_ms, ROUND(a.p - b.p, 2) AS p95_change_ms
FROM (SELECT * FROM r WHERE now) a FULL JOIN (SELECT * FROM r WHERE NOT now) b USING (endpoint)
