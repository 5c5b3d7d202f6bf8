-- CSV lines of the table in time order: whole seconds, NULL empty, quoting fields with a comma or quote.
WITH f AS (
  SELECT timestamp AS ts, log_id AS id,
         [CAST(log_id AS VARCHAR), strftime(timestamp, '%Y-%m-%d %H:%M:%S'), endpoint, method,
          CAST(status_code AS VARCHAR), CAST(response_time_ms AS VARCHAR), error_type, user_id, ip_address] AS v
  FROM request_log
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ts, id) AS BIGINT) AS line_no,
       array_to_string(list_transform(v, lambda x: CASE WHEN x IS NULL THEN ''
                                                 WHEN contains(x, ',') OR contains(x, '"') THEN '"' || replace(x, '"', '""') || '"'
                                                 ELSE x END), ',') AS line
FROM f ORDER BY line_no
