-- Per-cell statistics on a 0.004 x 0.002 degree grid (60 columns), hours 20:00-02:59.
WITH night AS (
  SELECT * FROM taxi_trips
  WHERE regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND (hour(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) >= 20
         OR hour(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) <= 2)
    AND pickup_latitude BETWEEN 40.7e0 AND 40.85e0
    AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0
), p AS (
  SELECT CAST(trunc((pickup_latitude - 40.7e0) / 0.004e0) AS BIGINT) * 60
         + CAST(trunc((pickup_longitude + 74.02e0) / 0.002e0) AS BIGINT) AS grid_id,
         count(*) AS pickups
  FROM night GROUP BY 1
), d AS (
  SELECT CAST(trunc((dropoff_latitude - 40.7e0) / 0.004e0) AS BIGINT) * 60
         + CAST(trunc((dropoff_longitude + 74.02e0) / 0.002e0) AS BIGINT) AS grid_id,
         count(*) AS dropoffs, coalesce(sum(tip_amount), 0) AS tip
  FROM night WHERE dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL GROUP BY 1
), v AS (
  SELECT CAST(trunc((lat - 40.7e0) / 0.004e0) AS BIGINT) * 60
         + CAST(trunc((long + 74.02e0) / 0.002e0) AS BIGINT) AS grid_id,
         count(*) AS n, coalesce(sum(review), 0) AS reviews, coalesce(sum(CAST(rating AS DOUBLE)), 0) AS ratings
  FROM venue_points
  WHERE lat BETWEEN 40.7e0 AND 40.85e0 AND long BETWEEN -74.02e0 AND -73.9e0
  GROUP BY 1
)
SELECT CAST(grid_id AS INTEGER) AS grid_id, CAST(pickups AS BIGINT) AS pickups, CAST(dropoffs AS BIGINT) AS dropoffs,
       CAST(tip AS DOUBLE) AS tip, CAST(n AS BIGINT) AS number_of_restaurants,
       CAST(reviews AS BIGINT) AS total_review_cnts, CAST(ratings AS DOUBLE) AS sum_of_ratings
FROM p JOIN d USING (grid_id) JOIN v USING (grid_id)
