-- Night cell statistics with matched venues (at their licence's position) as the venue side.
WITH lic AS (
  SELECT DISTINCT ON (license_s_no) * FROM licences WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), cand AS (
  SELECT * FROM venue_directory
  WHERE lat IS NOT NULL AND lon IS NOT NULL
    AND (list_contains(list_transform(categories, lambda c: c.alias), 'restaurants')
         OR list_contains(list_transform(categories, lambda c: c.alias), 'nightlife'))
), pairs AS (
  SELECT l.license_s_no, v.id, 2 * 6371008.8e0 * asin(sqrt(least(pow(sin(radians(v.lat - l.latitude) / 2), 2) + cos(radians(l.latitude)) * cos(radians(v.lat)) * pow(sin(radians(v.lon - l.longitude) / 2), 2), 1.0e0))) AS d FROM lic l, cand v WHERE 2 * 6371008.8e0 * asin(sqrt(least(pow(sin(radians(v.lat - l.latitude) / 2), 2) + cos(radians(l.latitude)) * cos(radians(v.lat)) * pow(sin(radians(v.lon - l.longitude) / 2), 2), 1.0e0))) <= 20.0e0
), best AS (
  SELECT license_s_no, id FROM (
    SELECT *, row_number() OVER (PARTITION BY license_s_no ORDER BY d, id) AS rn FROM pairs) WHERE rn = 1
), kept AS (
  SELECT b.id, l.license_s_no, l.license_type_name, l.address, l.latitude, l.longitude,
         v.name, v.rating, v.review_count, v.categories, v.address_lines,
         row_number() OVER (PARTITION BY b.id ORDER BY l.license_s_no) AS rk
  FROM best b JOIN lic l USING (license_s_no) JOIN venue_directory v ON v.id = b.id
  WHERE len(v.address_lines) > 0
), enriched AS (
  SELECT id, name, rating, review_count,
         '[' || array_to_string(list_transform(categories, lambda c: '[' || CASE WHEN contains(c.name, '''') THEN '"' || replace(c.name, '"', '\"') || '"' ELSE '''' || c.name || '''' END || ', ' || CASE WHEN contains(c.alias, '''') THEN '"' || replace(c.alias, '"', '\"') || '"' ELSE '''' || c.alias || '''' END || ']'), ', ') || ']' AS categories,
         address_lines[1] AS address,
         trim(regexp_replace(address, '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g')) AS orig_add,
         latitude AS lat, longitude AS long, license_s_no, license_type_name
  FROM kept WHERE rk = 1
), night AS (
  SELECT * FROM taxi_trips
  WHERE regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND (hour(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) >= 22
         OR hour(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) <= 3)
    AND pickup_latitude BETWEEN 40.7e0 AND 40.85e0
    AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0
), p AS (
  SELECT CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120
         + CAST(trunc((pickup_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS grid_id,
         count(*) AS pickups
  FROM night GROUP BY 1
), d AS (
  SELECT CAST(trunc((dropoff_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120
         + CAST(trunc((dropoff_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS grid_id,
         count(*) AS dropoffs, coalesce(sum(tip_amount), 0) AS tip
  FROM night WHERE dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL GROUP BY 1
), v AS (
  SELECT CAST(trunc((lat - 40.7e0) / 0.002e0) AS BIGINT) * 120
         + CAST(trunc((long + 74.02e0) / 0.001e0) AS BIGINT) AS grid_id,
         count(*) AS n, coalesce(sum(review), 0) AS reviews, coalesce(sum(CAST(rating AS DOUBLE)), 0) AS ratings
  FROM (SELECT review_count AS review, CAST(rating AS FLOAT) AS rating, lat, long FROM enriched)
  WHERE lat BETWEEN 40.7e0 AND 40.85e0 AND long BETWEEN -74.02e0 AND -73.9e0
  GROUP BY 1
)
SELECT CAST(grid_id AS INTEGER) AS grid_id, CAST(pickups AS BIGINT) AS pickups, CAST(dropoffs AS BIGINT) AS dropoffs,
       CAST(tip AS DOUBLE) AS tip, CAST(n AS BIGINT) AS number_of_restaurants,
       CAST(reviews AS BIGINT) AS total_review_cnts, CAST(ratings AS DOUBLE) AS sum_of_ratings
FROM p JOIN d USING (grid_id) JOIN v USING (grid_id)
