-- Each (error type, status) as an exact share of all errors, with first and latest time.
WITH g AS (
  SELECT error_type, status_code, COUNT(*) AS occurrences,
         MIN(timestamp) AS first_occurrence, MAX(timestamp) AS latest_occurrence
  FROM request_log WHERE status_code >= 400 GROUP BY error_type, status_code
), t AS (SELECT SUM(occurrences) AS total FROM g)
SELECT error_type, status_code, occurrences,
       CAST((20000 * CAST(occurrences AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_all_errors,
       first_occurrence, latest_occurrence
FROM g, t ORDER BY occurrences DESC, status_code ASC, error_type ASC NULLS LAST
