-- Card tip rate per dropoff cell.
SELECT CAST(CAST(trunc((dropoff_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((dropoff_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) AS grid_id, CAST(count(*) AS BIGINT) AS trips, sum(tip_amount) AS tip_sum, sum(fare_amount) AS fare_sum,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM taxi_trips
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL AND (dropoff_latitude BETWEEN 40.7e0 AND 40.85e0 AND dropoff_longitude BETWEEN -74.02e0 AND -73.9e0)
GROUP BY 1
