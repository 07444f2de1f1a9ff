-- Night dropoffs within 50 m of each venue (brute-force cross product).
WITH t AS (
  SELECT dropoff_latitude, dropoff_longitude FROM taxi_trips
  WHERE regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND (hour(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) >= 22 OR hour(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) <= 3)
    AND dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
), v AS (SELECT id, lat, lon FROM venue_directory WHERE lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT v.id, count(*) AS n FROM v, t WHERE 2 * 6371008.8e0 * asin(sqrt(least(pow(sin(radians(v.lat - t.dropoff_latitude) / 2), 2) + cos(radians(t.dropoff_latitude)) * cos(radians(v.lat)) * pow(sin(radians(v.lon - t.dropoff_longitude) / 2), 2), 1.0e0))) <= 50.0e0 GROUP BY v.id)
SELECT v.id, CAST(coalesce(c.n, 0) AS BIGINT) AS night_dropoffs FROM v LEFT JOIN c USING (id)
