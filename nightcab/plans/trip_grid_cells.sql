-- Pickup and dropoff cell and box membership of every trip.
SELECT source_file, tpep_pickup_datetime,
       CASE WHEN pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL THEN CAST(CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((pickup_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) END AS pickup_cell,
       CASE WHEN dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL THEN CAST(CAST(trunc((dropoff_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((dropoff_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) END AS dropoff_cell,
       CASE WHEN pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL THEN coalesce((pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0), false) END AS pickup_in_box,
       CASE WHEN dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL THEN coalesce((dropoff_latitude BETWEEN 40.7e0 AND 40.85e0 AND dropoff_longitude BETWEEN -74.02e0 AND -73.9e0), false) END AS dropoff_in_box
FROM taxi_trips
