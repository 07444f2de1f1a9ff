-- Venues open at night, by day only and of unknown hours per cell, beside the cell's night trips.
-- Every minute of a day from 22:00 until just before 04:00 is tried.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM taxi_trips
), night AS (
  SELECT *, CAST(ts AS DATE) AS date, CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) * 120 + trunc((pickup_longitude + 74.02e0) / 0.001e0) AS INTEGER) AS pickup_cell
  FROM t WHERE (hour(ts) >= 22 OR hour(ts) <= 3) AND pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0
), valid AS (
  SELECT DISTINCT venue_id, day * 1440 + o AS s, day * 1440 + c + CASE WHEN c <= o THEN 1440 ELSE 0 END AS e
  FROM (SELECT venue_id, day,
               CAST(substr(opens, 1, 2) AS INTEGER) * 60 + CAST(substr(opens, 4, 2) AS INTEGER) AS o,
               CAST(substr(closes, 1, 2) AS INTEGER) * 60 + CAST(substr(closes, 4, 2) AS INTEGER) AS c
        FROM (SELECT * FROM venue_hours WHERE regexp_full_match(opens, '([01]\d|2[0-3]):[0-5]\d') AND regexp_full_match(closes, '([01]\d|2[0-3]):[0-5]\d')))
), minutes AS (
  SELECT m FROM range(0, 2 * 1440) r(m) WHERE m % 1440 >= 1320 OR m % 1440 < 240
), hours AS (
  SELECT venue_id, max(CAST(m IS NOT NULL AS INTEGER)) = 1 AS late
  FROM valid LEFT JOIN minutes ON m >= s % 1440 AND m < s % 1440 + e - s GROUP BY 1
), v AS (
  SELECT CAST(trunc((lat - 40.7e0) / 0.002e0) * 120 + trunc((lon + 74.02e0) / 0.001e0) AS INTEGER) AS grid_id, late, rating
  FROM venue_directory d LEFT JOIN hours h ON h.venue_id = d.id WHERE lat BETWEEN 40.7e0 AND 40.85e0 AND lon BETWEEN -74.02e0 AND -73.9e0
), per_cell AS (
  SELECT grid_id, count(*) FILTER (late) AS night_venues, count(*) FILTER (NOT late) AS day_venues, count(*) FILTER (late IS NULL) AS unknown_venues,
         avg(rating) FILTER (late) AS night_rating, avg(rating) FILTER (NOT late) AS day_rating
  FROM v GROUP BY 1
), p AS (
  SELECT pickup_cell AS grid_id, count(*) AS pickups FROM night GROUP BY 1
), d AS (
  SELECT CAST(trunc((dropoff_latitude - 40.7e0) / 0.002e0) * 120 + trunc((dropoff_longitude + 74.02e0) / 0.001e0) AS INTEGER) AS grid_id, count(*) AS dropoffs, sum(tip_amount) AS tip
  FROM night WHERE dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL GROUP BY 1
)
SELECT per_cell.*, coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs, coalesce(tip, 0.0e0) AS tip
FROM per_cell LEFT JOIN p USING (grid_id) LEFT JOIN d USING (grid_id)
