-- Evening (20-23), late-night (22-03) and overlapping pickups per cell.
WITH t AS (SELECT CAST(CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((pickup_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) AS grid_id, hour(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) AS h FROM taxi_trips WHERE (pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0) AND (CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)
SELECT grid_id, CAST(count(*) FILTER (WHERE h BETWEEN 20 AND 23) AS BIGINT) AS evening,
       CAST(count(*) FILTER (WHERE h >= 22 OR h <= 3) AS BIGINT) AS night,
       CAST(count(*) FILTER (WHERE h IN (22, 23)) AS BIGINT) AS overlap
FROM t GROUP BY grid_id HAVING evening > 0 OR night > 0
