-- Getis-Ord score of every cell and date with a night pickup; blocks are summed pair by pair.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM taxi_trips
), night AS (
  SELECT *, CAST(ts AS DATE) AS date, CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) * 120 + trunc((pickup_longitude + 74.02e0) / 0.001e0) AS INTEGER) AS pickup_cell
  FROM t WHERE (hour(ts) >= 22 OR hour(ts) <= 3) AND pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0
), x AS (
  SELECT date, pickup_cell AS grid_id, pickup_cell // 120 AS r, pickup_cell % 120 AS c, count(*) AS pickups FROM night GROUP BY 1, 2
), g AS (
  SELECT min(date) AS first, max(date) AS last, 9000.0e0 * (date_diff('day', min(date), max(date)) + 1) AS n,
         sum(pickups) / (9000.0e0 * (date_diff('day', min(date), max(date)) + 1)) AS mean,
         sum(pickups * pickups) / (9000.0e0 * (date_diff('day', min(date), max(date)) + 1)) AS squares FROM x
), near AS (
  SELECT a.date, a.grid_id, a.pickups, a.r, a.c, sum(b.pickups) AS t
  FROM x a JOIN (SELECT date + CAST(s AS INTEGER) AS near_date, r, c, pickups FROM x, range(-1, 2) k(s)) b
    ON b.near_date = a.date AND abs(a.r - b.r) <= 1 AND abs(a.c - b.c) <= 1 GROUP BY ALL
), sized AS (
  SELECT *, (least(r + 1, 74) - greatest(r - 1, 0) + 1.0e0) * (least(c + 1, 119) - greatest(c - 1, 0) + 1)
            * (date_diff('day', greatest(date - 1, first), least(date + 1, last)) + 1) AS w FROM near, g
)
SELECT date, grid_id, pickups, CAST(t AS BIGINT) AS block_pickups,
       (t - mean * w) / (sqrt(squares - mean * mean) * sqrt((n * w - w * w) / (n - 1))) AS z_score
FROM sized
