-- Raw yellow CSV lines as typed rows bound by position; headers and blank lines skipped.
WITH b AS (
  SELECT file_name, line_no, string_split(line, ',') AS t FROM trip_lines
  WHERE line_no <> 1 AND line <> 'VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,pickup_latitude,RateCodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount' AND trim(line) <> ''
)
SELECT file_name, line_no,
  TRY_CAST(nullif(trim(t[1]), '') AS INTEGER) AS vendor_id,
  nullif(trim(t[2]), '') AS tpep_pickup_datetime,
  nullif(trim(t[3]), '') AS tpep_dropoff_datetime,
  TRY_CAST(nullif(trim(t[4]), '') AS INTEGER) AS passenger_count,
  TRY_CAST(nullif(trim(t[5]), '') AS DOUBLE) AS trip_distance,
  TRY_CAST(nullif(trim(t[6]), '') AS DOUBLE) AS pickup_longitude,
  TRY_CAST(nullif(trim(t[7]), '') AS DOUBLE) AS pickup_latitude,
  TRY_CAST(nullif(trim(t[8]), '') AS INTEGER) AS ratecode_id,
  nullif(trim(t[9]), '') AS store_and_fwd_flag,
  TRY_CAST(nullif(trim(t[10]), '') AS DOUBLE) AS dropoff_longitude,
  TRY_CAST(nullif(trim(t[11]), '') AS DOUBLE) AS dropoff_latitude,
  TRY_CAST(nullif(trim(t[12]), '') AS INTEGER) AS payment_type,
  TRY_CAST(nullif(trim(t[13]), '') AS DOUBLE) AS fare_amount,
  TRY_CAST(nullif(trim(t[14]), '') AS DOUBLE) AS extra,
  TRY_CAST(nullif(trim(t[15]), '') AS DOUBLE) AS mta_tax,
  TRY_CAST(nullif(trim(t[16]), '') AS DOUBLE) AS tip_amount,
  TRY_CAST(nullif(trim(t[17]), '') AS DOUBLE) AS tolls_amount,
  TRY_CAST(nullif(trim(t[18]), '') AS DOUBLE) AS improvement_surcharge,
  TRY_CAST(nullif(trim(t[19]), '') AS DOUBLE) AS total_amount
FROM b
