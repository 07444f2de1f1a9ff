-- Night pickups, dropoffs and tips per cell for yellow and green cabs.
WITH both_ AS (
  SELECT 'yellow' AS colour, tpep_pickup_datetime AS pt, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, tip_amount FROM taxi_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, tip_amount FROM green_trips
), night AS (
  SELECT * FROM both_ WHERE regexp_full_match(pt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND (hour(try_strptime(pt, '%Y-%m-%d %H:%M:%S')) >= 22 OR hour(try_strptime(pt, '%Y-%m-%d %H:%M:%S')) <= 3)
), e AS (
  SELECT colour, CAST(CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((pickup_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) AS grid_id,
         1 AS p, 0 AS d, 0.0e0 AS t
  FROM night WHERE pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0
  UNION ALL
  SELECT colour, CAST(CAST(trunc((dropoff_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((dropoff_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER),
         0, 1, coalesce(tip_amount, 0.0e0)
  FROM night WHERE dropoff_latitude BETWEEN 40.7e0 AND 40.85e0 AND dropoff_longitude BETWEEN -74.02e0 AND -73.9e0
)
SELECT grid_id,
  CAST(coalesce(sum(p) FILTER (WHERE colour = 'yellow'), 0) AS BIGINT) AS yellow_pickups,
  CAST(coalesce(sum(p) FILTER (WHERE colour = 'green'), 0) AS BIGINT) AS green_pickups,
  CAST(coalesce(sum(d) FILTER (WHERE colour = 'yellow'), 0) AS BIGINT) AS yellow_dropoffs,
  CAST(coalesce(sum(d) FILTER (WHERE colour = 'green'), 0) AS BIGINT) AS green_dropoffs,
  CAST(coalesce(sum(t) FILTER (WHERE colour = 'yellow'), 0) AS DOUBLE) AS yellow_tip,
  CAST(coalesce(sum(t) FILTER (WHERE colour = 'green'), 0) AS DOUBLE) AS green_tip
FROM e GROUP BY grid_id
