-- Trips with an impossible duration, distance or speed.
WITH t AS (
  SELECT source_file, tpep_pickup_datetime, trip_distance,
         CAST(date_diff('second', CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS s
  FROM taxi_trips WHERE (CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL AND (CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL AND trip_distance IS NOT NULL
), f AS (
  SELECT *, CASE WHEN s < 0 THEN 'negative_duration' WHEN s > 86400 THEN 'too_long'
                 WHEN trip_distance > 200 THEN 'too_far'
                 WHEN s > 0 AND trip_distance / (s / 3600.0e0) > 100 THEN 'too_fast' END AS flag FROM t
)
SELECT source_file, tpep_pickup_datetime, trip_distance, s AS duration_s, flag FROM f WHERE flag IS NOT NULL
