-- Row counts and money totals per colour and monthly file.
WITH both_ AS (
  SELECT 'yellow' AS colour, source_file, tpep_pickup_datetime AS pt, payment_type, fare_amount, tip_amount, total_amount FROM taxi_trips
  UNION ALL
  SELECT 'green', source_file, lpep_pickup_datetime, payment_type, fare_amount, tip_amount, total_amount FROM green_trips
)
SELECT colour, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS file_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE regexp_full_match(pt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(pt, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS BIGINT) AS valid_pickups,
       CAST(count(*) FILTER (WHERE payment_type = 1) AS BIGINT) AS card_trips,
       coalesce(sum(fare_amount), 0.0) AS fare_sum, coalesce(sum(tip_amount), 0.0) AS tip_sum, coalesce(sum(total_amount), 0.0) AS total_sum
FROM both_ GROUP BY 1, 2
