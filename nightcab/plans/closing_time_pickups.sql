-- Pickups within 50 m of each venue in the half hours before and after it closes, found minute by minute.
WITH valid AS (
  SELECT DISTINCT venue_id, day * 1440 + o AS s, day * 1440 + c + CASE WHEN c <= o THEN 1440 ELSE 0 END AS e
  FROM (SELECT venue_id, day,
               CAST(substr(opens, 1, 2) AS INTEGER) * 60 + CAST(substr(opens, 4, 2) AS INTEGER) AS o,
               CAST(substr(closes, 1, 2) AS INTEGER) * 60 + CAST(substr(closes, 4, 2) AS INTEGER) AS c
        FROM (SELECT * FROM venue_hours WHERE regexp_full_match(opens, '([01]\d|2[0-3]):[0-5]\d') AND regexp_full_match(closes, '([01]\d|2[0-3]):[0-5]\d')))
), open AS (
  SELECT DISTINCT venue_id, m % 10080 AS m FROM (SELECT venue_id, unnest(range(s, e)) AS m FROM valid)
), closing AS (
  SELECT DISTINCT venue_id, e % 10080 AS m FROM valid
  WHERE NOT EXISTS (SELECT 1 FROM open WHERE open.venue_id = valid.venue_id AND open.m = valid.e % 10080)
), around AS (
  SELECT DISTINCT venue_id, (m + k + 10080) % 10080 AS m, k >= 0 AS after FROM closing, range(-30, 30) r(k)
), t AS (
  SELECT row_number() OVER () AS n, pickup_latitude AS a, pickup_longitude AS b, CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM taxi_trips
), timed AS (
  SELECT n, a, b, (isodow(ts) - 1) * 1440 + hour(ts) * 60 + minute(ts) AS m FROM t WHERE ts IS NOT NULL
), pairs AS (
  SELECT id, after, count(*) AS n
  FROM venue_directory v JOIN around ON venue_id = id JOIN timed USING (m)
  WHERE 2 * 6371008.8e0 * asin(sqrt(least(pow(sin(radians(lat - a) / 2), 2) + cos(radians(a)) * cos(radians(lat)) * pow(sin(radians(lon - b) / 2), 2), 1.0e0))) <= 50.0e0 GROUP BY 1, 2
)
SELECT v.id, c.closings, coalesce(b.n, 0) AS pickups_before, coalesce(a.n, 0) AS pickups_after
FROM venue_directory v JOIN (SELECT venue_id, count(*) AS closings FROM closing GROUP BY 1) c ON c.venue_id = v.id
LEFT JOIN pairs b ON b.id = v.id AND NOT b.after LEFT JOIN pairs a ON a.id = v.id AND a.after
WHERE v.lat IS NOT NULL AND v.lon IS NOT NULL
