WITH trip_points AS (
  SELECT *, CASE WHEN regexp_full_match(distance_miles, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(distance_miles AS DOUBLE) END AS distance, CAST(trunc((((CASE WHEN regexp_full_match(dropoff_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') AND try_strptime(substr(dropoff_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN epoch_us(try_strptime(substr(dropoff_time, 1, 19), '%Y-%m-%d %H:%M:%S')) - (CASE WHEN substr(dropoff_time, 21, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(dropoff_time, 22, 2) AS BIGINT) * 60 + CAST(substr(dropoff_time, 24, 2) AS BIGINT)) * 60000000 END) - (CASE WHEN regexp_full_match(request_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') AND try_strptime(substr(request_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN epoch_us(try_strptime(substr(request_time, 1, 19), '%Y-%m-%d %H:%M:%S')) - (CASE WHEN substr(request_time, 21, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(request_time, 22, 2) AS BIGINT) * 60 + CAST(substr(request_time, 24, 2) AS BIGINT)) * 60000000 END)) / 60000000.0)) AS BIGINT) AS minutes FROM trips_data
)
SELECT export_id, distance AS distance_miles, count(*) AS trip_count, min(minutes) AS min_minutes, max(minutes) AS max_minutes, avg(minutes) AS avg_minutes
FROM trip_points GROUP BY export_id, distance
