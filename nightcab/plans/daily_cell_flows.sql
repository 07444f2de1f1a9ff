-- Daily pickups and dropoffs per cell, dated by pickup.
WITH t AS (SELECT *, CAST(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS DATE) AS d FROM taxi_trips WHERE (CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
e AS (
  SELECT d, CAST(CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((pickup_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) AS grid_id, 1 AS p, 0 AS q FROM t WHERE (pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0)
  UNION ALL
  SELECT d, CAST(CAST(trunc((dropoff_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((dropoff_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) AS grid_id, 0 AS p, 1 AS q FROM t WHERE (dropoff_latitude BETWEEN 40.7e0 AND 40.85e0 AND dropoff_longitude BETWEEN -74.02e0 AND -73.9e0)
)
SELECT d AS date, grid_id, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(q) AS BIGINT) AS dropoffs FROM e GROUP BY 1, 2
