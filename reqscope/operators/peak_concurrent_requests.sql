-- The number in flight can only peak when an hour or a request begins, so it is counted at each such moment.
WITH s AS (
  SELECT timestamp AS a, timestamp + response_time_ms * INTERVAL 1 MILLISECOND AS b FROM request_log WHERE response_time_ms > 0
), h AS (
  SELECT a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM s
), moments AS (
  SELECT DISTINCT hour, greatest(a, hour) AS moment FROM h
), n AS (
  SELECT m.hour, m.moment, COUNT(*) AS flying FROM moments m JOIN h ON h.hour = m.hour AND h.a <= m.moment AND h.b > m.moment GROUP BY ALL
), busy AS (
  SELECT hour, SUM(epoch_us(least(b, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour))) / 3600000000 AS mean FROM h GROUP BY hour
)
SELECT hour, MAX(flying) AS peak_in_flight, arg_min(moment, (-flying, moment)) AS peak_at, ANY_VALUE(mean) AS avg_in_flight
FROM n JOIN busy USING (hour) GROUP BY hour
