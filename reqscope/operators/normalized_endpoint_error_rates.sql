-- Error rates per normalized path: no query string or trailing spaces, lower case, numeric segments as {id}, no trailing slash.
WITH k AS (
  SELECT regexp_replace(
           regexp_replace(
             regexp_replace(lower(regexp_replace(regexp_replace(endpoint, '\?.*$', ''), '\s+$', '')),
                            '/[0-9]+(/|$)', '/{id}\1', 'g'),
             '/[0-9]+(/|$)', '/{id}\1', 'g'),
           '(.)/+$', '\1') AS path,
         endpoint, status_code
  FROM request_log
)
SELECT path, COUNT(DISTINCT endpoint) AS spellings, COUNT(*) AS total_requests,
       CAST(SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS errors,
       CAST((20000 * CAST(SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS error_rate_pct
FROM k GROUP BY path ORDER BY error_rate_pct DESC, path ASC
