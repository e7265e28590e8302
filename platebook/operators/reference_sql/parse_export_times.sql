WITH t AS (
  SELECT order_time AS time_text FROM eats_order_details UNION SELECT request_time FROM trips_data
  UNION SELECT begin_trip_time FROM trips_data UNION SELECT dropoff_time FROM trips_data
)
SELECT time_text, CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(time_text, 1, 19), '%Y-%m-%d %H:%M:%S') END AS wall_clock, make_timestamp(CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') AND try_strptime(substr(time_text, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN epoch_us(try_strptime(substr(time_text, 1, 19), '%Y-%m-%d %H:%M:%S')) - (CASE WHEN substr(time_text, 21, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(time_text, 22, 2) AS BIGINT) * 60 + CAST(substr(time_text, 24, 2) AS BIGINT)) * 60000000 END) AS instant,
       CASE WHEN CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(time_text, 1, 19), '%Y-%m-%d %H:%M:%S') END IS NOT NULL THEN CAST((CASE WHEN substr(time_text, 21, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(time_text, 22, 2) AS INTEGER) * 60 + CAST(substr(time_text, 24, 2) AS INTEGER)) AS INTEGER) END AS offset_minutes
FROM t WHERE time_text IS NOT NULL
