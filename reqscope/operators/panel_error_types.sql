-- Each (error type, status) in [start, end] as an exact share of the range's errors.
WITH g AS (
  SELECT error_type, status_code, COUNT(*) AS occurrences FROM request_log
  WHERE status_code >= 400 AND timestamp BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end'
  GROUP BY error_type, status_code
), t AS (SELECT SUM(occurrences) AS total FROM g)
SELECT error_type, status_code, occurrences,
       CAST((20000 * CAST(occurrences AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS pct
FROM g, t ORDER BY occurrences DESC, status_code ASC, error_type ASC NULLS LAST
