-- The ten busiest night pickup cells of each monthly file.
WITH t AS (
  SELECT regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS file_month, CAST(CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((pickup_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) AS grid_id
  FROM taxi_trips WHERE (pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0) AND (hour(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) >= 22 OR hour(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) <= 3)
), c AS (SELECT file_month, grid_id, count(*) AS n FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY file_month ORDER BY n DESC, grid_id ASC) AS rk FROM c)
SELECT file_month, CAST(rk AS INTEGER) AS rank, grid_id, CAST(n AS BIGINT) AS pickups FROM r WHERE rk <= 10
