WITH trip_exports AS (
  SELECT DISTINCT t.account_id, t.export_id, e.delivered_at FROM trips_data t LEFT JOIN data_exports e USING (export_id)
), latest_trip AS (
  SELECT account_id, export_id FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY delivered_at DESC NULLS LAST, export_id DESC) AS rn FROM trip_exports)
  WHERE rn = 1
), latest_trips AS (
  SELECT t.* FROM trips_data t JOIN latest_trip USING (account_id, export_id)
), p AS (
  SELECT city, product_type, trip_status, CAST(trunc((((CASE WHEN regexp_full_match(dropoff_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') AND try_strptime(substr(dropoff_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN epoch_us(try_strptime(substr(dropoff_time, 1, 19), '%Y-%m-%d %H:%M:%S')) - (CASE WHEN substr(dropoff_time, 21, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(dropoff_time, 22, 2) AS BIGINT) * 60 + CAST(substr(dropoff_time, 24, 2) AS BIGINT)) * 60000000 END) - (CASE WHEN regexp_full_match(request_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') AND try_strptime(substr(request_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN epoch_us(try_strptime(substr(request_time, 1, 19), '%Y-%m-%d %H:%M:%S')) - (CASE WHEN substr(request_time, 21, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(request_time, 22, 2) AS BIGINT) * 60 + CAST(substr(request_time, 24, 2) AS BIGINT)) * 60000000 END)) / 60000000.0)) AS BIGINT) AS minutes FROM latest_trips
)
SELECT city, product_type, count(*) AS trips, avg(minutes) AS avg_minutes, max(minutes) AS max_minutes
FROM p WHERE trip_status = 'COMPLETED' AND minutes IS NOT NULL AND minutes >= 0 GROUP BY 1, 2
