-- Card tips by the rating of the venue nearest to the pickup (brute-force cross product).
WITH cand AS (
  SELECT * FROM venue_directory
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND list_has_any(list_transform(categories, lambda c: c.alias), ['restaurants', 'nightlife'])
), card AS (
  SELECT row_number() OVER () AS n, pickup_latitude AS a, pickup_longitude AS b, tip_amount, fare_amount
  FROM taxi_trips WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
), pairs AS (
  SELECT n, id, rating, 2 * 6371008.8e0 * asin(sqrt(least(pow(sin(radians(lat - a) / 2), 2) + cos(radians(a)) * cos(radians(lat)) * pow(sin(radians(lon - b) / 2), 2), 1.0e0))) AS d FROM card, cand
), near AS (
  SELECT n, arg_min({'id': id, 'rating': rating}, {'d': d, 'id': id}) AS v FROM pairs WHERE d <= 50.0e0 GROUP BY n
)
SELECT v.rating AS rating, count(DISTINCT v.id) AS venues, count(*) AS trips, sum(tip_amount) AS tip_sum, sum(fare_amount) AS fare_sum,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM card LEFT JOIN near USING (n) GROUP BY 1
