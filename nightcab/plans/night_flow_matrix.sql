-- Night trips between every two cells of the box, joined with those of the opposite direction.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM taxi_trips
), night AS (
  SELECT *, CAST(ts AS DATE) AS date, CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) * 120 + trunc((pickup_longitude + 74.02e0) / 0.001e0) AS INTEGER) AS pickup_cell
  FROM t WHERE (hour(ts) >= 22 OR hour(ts) <= 3) AND pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0
), ended AS (
  SELECT pickup_cell, CAST(trunc((dropoff_latitude - 40.7e0) / 0.002e0) * 120 + trunc((dropoff_longitude + 74.02e0) / 0.001e0) AS INTEGER) AS dropoff_cell, fare_amount, tip_amount,
         date_diff('second', ts, CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END) AS s
  FROM night WHERE dropoff_latitude BETWEEN 40.7e0 AND 40.85e0 AND dropoff_longitude BETWEEN -74.02e0 AND -73.9e0
), m AS (
  SELECT pickup_cell, dropoff_cell, count(*) AS trips, avg(s) FILTER (s >= 0) AS mean_duration_s,
         coalesce(sum(fare_amount), 0.0e0) AS fare_sum, coalesce(sum(tip_amount), 0.0e0) AS tip_sum
  FROM ended GROUP BY 1, 2
)
SELECT m.pickup_cell, m.dropoff_cell, m.trips, coalesce(o.trips, 0) AS return_trips, m.mean_duration_s, m.fare_sum, m.tip_sum
FROM m LEFT JOIN m o ON o.pickup_cell = m.dropoff_cell AND o.dropoff_cell = m.pickup_cell
