-- Trips whose total differs by a cent or more from the sum of its six parts.
WITH t AS (
  SELECT source_file, tpep_pickup_datetime, total_amount,
         round(fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge, 2) AS component_sum
  FROM taxi_trips
  WHERE fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL
)
SELECT *, round(total_amount - component_sum, 2) AS difference FROM t WHERE abs(round(total_amount - component_sum, 2)) >= 0.01
