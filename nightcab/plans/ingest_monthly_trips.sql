-- Both colours in one typed layout with colour and file month.
SELECT 'yellow' AS colour, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS file_month, vendor_id,
  CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
  CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS dropoff_datetime,
  passenger_count, trip_distance, pickup_longitude, pickup_latitude, ratecode_id, store_and_fwd_flag, dropoff_longitude,
  dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS INTEGER) AS trip_type
FROM taxi_trips
UNION ALL
SELECT 'green', regexp_extract(source_file, '(\d{4}-\d{2})', 1), vendor_id,
  CASE WHEN regexp_full_match(lpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(lpep_dropoff_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END,
  passenger_count, trip_distance, pickup_longitude, pickup_latitude, ratecode_id, store_and_fwd_flag, dropoff_longitude,
  dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  ehail_fee, trip_type
FROM green_trips
