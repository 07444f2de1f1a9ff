-- Trips with stored pickup time, date and hour.
SELECT *, CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pickup_ts, CAST(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS DATE) AS pickup_date, CAST(hour(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) AS INTEGER) AS pickup_hour FROM taxi_trips
