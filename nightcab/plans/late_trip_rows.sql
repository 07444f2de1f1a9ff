-- Trips dated before or after their monthly file's month.
WITH both_ AS (
  SELECT source_file, tpep_pickup_datetime AS pt FROM taxi_trips
  UNION ALL SELECT source_file, lpep_pickup_datetime FROM green_trips
), t AS (
  SELECT source_file, CASE WHEN regexp_full_match(pt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(pt, '%Y-%m-%d %H:%M:%S') END AS ts,
         CAST(regexp_extract(source_file, '(\d{4}-\d{2})', 1) || '-01' AS DATE) AS ms
  FROM both_
)
SELECT source_file,
       CAST(count(*) FILTER (WHERE date_trunc('month', ts) < ms) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE date_trunc('month', ts) > ms) AS BIGINT) AS ahead_rows,
       min(ts) FILTER (WHERE date_trunc('month', ts) < ms) AS earliest_pickup,
       CAST(max(date_diff('day', CAST(ts AS DATE), ms)) FILTER (WHERE date_trunc('month', ts) < ms) AS INTEGER) AS max_days_late
FROM t WHERE ts IS NOT NULL GROUP BY source_file
