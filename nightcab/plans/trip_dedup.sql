-- Distinct trip records with their number of copies.
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM taxi_trips GROUP BY ALL
