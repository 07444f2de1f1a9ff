-- Yellow trips with a pickup hour of 20 to 23, all columns.
SELECT * FROM taxi_trips WHERE hour(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END) BETWEEN 20 AND 23
