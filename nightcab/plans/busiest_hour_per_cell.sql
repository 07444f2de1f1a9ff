-- Busiest pickup hour of each cell (ties to the earliest) and its share.
WITH t AS (SELECT CAST(CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((pickup_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) AS grid_id, CAST(hour(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) AS INTEGER) AS h FROM taxi_trips WHERE (pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0) AND (CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
c AS (SELECT grid_id, h, count(*) AS n FROM t GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY grid_id) AS total,
             row_number() OVER (PARTITION BY grid_id ORDER BY n DESC, h ASC) AS rn FROM c)
SELECT grid_id, h AS hour, CAST(n AS BIGINT) AS pickups, n / total AS share FROM r WHERE rn = 1
