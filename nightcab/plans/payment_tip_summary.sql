-- Tipping by payment type.
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips, CAST(count(*) FILTER (WHERE tip_amount > 0) AS BIGINT) AS tipped_trips,
       coalesce(sum(tip_amount), 0.0) AS tip_sum, coalesce(sum(fare_amount), 0.0) AS fare_sum,
       sum(tip_amount) FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL)
         / nullif(sum(fare_amount) FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL), 0) AS tip_rate
FROM taxi_trips GROUP BY payment_type
