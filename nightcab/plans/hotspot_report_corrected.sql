-- Top ten hotspots of the corrected per-cell statistics.
WITH stats AS (
WITH night AS (
  SELECT * FROM taxi_trips
  WHERE regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND (hour(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) >= 22
         OR hour(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) <= 3)
), p AS (
  SELECT CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120
         + CAST(trunc((pickup_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS grid_id, count(*) AS pickups
  FROM night
  WHERE pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0
  GROUP BY 1
), d AS (
  SELECT CAST(trunc((dropoff_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120
         + CAST(trunc((dropoff_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS grid_id,
         count(*) AS dropoffs, coalesce(sum(CASE WHEN tip_amount > 0 THEN tip_amount ELSE 0 END), 0) AS tip
  FROM night
  WHERE dropoff_latitude BETWEEN 40.7e0 AND 40.85e0 AND dropoff_longitude BETWEEN -74.02e0 AND -73.9e0
  GROUP BY 1
), v AS (
  SELECT CAST(trunc((lat - 40.7e0) / 0.002e0) AS BIGINT) * 120
         + CAST(trunc((long + 74.02e0) / 0.001e0) AS BIGINT) AS grid_id,
         count(*) AS n, coalesce(sum(review), 0) AS reviews, coalesce(sum(CAST(rating AS DOUBLE)), 0) AS ratings
  FROM venue_points
  WHERE lat BETWEEN 40.7e0 AND 40.85e0 AND long BETWEEN -74.02e0 AND -73.9e0
  GROUP BY 1
)
SELECT CAST(grid_id AS INTEGER) AS grid_id, CAST(pickups AS BIGINT) AS pickups, CAST(dropoffs AS BIGINT) AS dropoffs,
       CAST(tip AS DOUBLE) AS tip, CAST(n AS BIGINT) AS number_of_restaurants,
       CAST(reviews AS BIGINT) AS total_review_cnts, CAST(ratings AS DOUBLE) AS sum_of_ratings
FROM p JOIN d USING (grid_id) JOIN v USING (grid_id)

), top AS (
  SELECT *, row_number() OVER (ORDER BY pickups DESC, dropoffs DESC, tip DESC, grid_id ASC) AS rk FROM stats
)
SELECT CAST(rk AS INTEGER) AS rank, grid_id,
       40.7e0 + 0.002e0 * CAST(grid_id // 120 AS DOUBLE) AS lat,
       -74.02e0 + 0.001e0 * CAST(grid_id % 120 AS DOUBLE) AS lon,
       pickups / 365.0e0 AS pickups, dropoffs / 365.0e0 AS dropoffs, tip / 365.0e0 AS tip,
       CAST(total_review_cnts AS DOUBLE) / number_of_restaurants AS avg_review,
       sum_of_ratings / number_of_restaurants AS avg_ratings
FROM top WHERE rk <= 10
