-- Every trip row exactly as often as it occurs.
SELECT * FROM taxi_trips
