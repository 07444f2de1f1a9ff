-- Night pickups per cell and over its 3x3 block of cells.
WITH t AS (SELECT CAST(CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((pickup_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) AS grid_id FROM taxi_trips WHERE (pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0) AND (hour(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) >= 22 OR hour(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) <= 3)),
c AS (SELECT grid_id, grid_id // 120 AS r, grid_id % 120 AS k, count(*) AS n FROM t GROUP BY 1)
SELECT a.grid_id, CAST(a.n AS BIGINT) AS pickups, CAST(sum(b.n) AS BIGINT) AS block_pickups
FROM c a JOIN c b ON abs(a.r - b.r) <= 1 AND abs(a.k - b.k) <= 1
GROUP BY a.grid_id, a.n
