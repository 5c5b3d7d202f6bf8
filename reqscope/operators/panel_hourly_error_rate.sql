-- Error percentage per clock hour with rows in [start, end].
SELECT date_trunc('hour', timestamp) AS time,
       CAST((20000 * CAST(SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS error_rate_pct
FROM request_log WHERE timestamp BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end'
GROUP BY 1 ORDER BY 1
