-- Directory venues per cell, how many are restaurants or nightlife, and mean rating.
SELECT CAST(CAST(trunc((lat - 40.7e0) / 0.002e0) AS BIGINT) * 120 + CAST(trunc((lon + 74.02e0) / 0.001e0) AS BIGINT) AS INTEGER) AS grid_id,
       CAST(count(*) AS BIGINT) AS venues,
       CAST(count(*) FILTER (WHERE list_contains(list_transform(categories, lambda c: c.alias), 'restaurants')) AS BIGINT) AS restaurants,
       CAST(count(*) FILTER (WHERE list_contains(list_transform(categories, lambda c: c.alias), 'nightlife')) AS BIGINT) AS nightlife,
       avg(rating) AS avg_rating
FROM venue_directory
WHERE lat BETWEEN 40.7e0 AND 40.85e0 AND lon BETWEEN -74.02e0 AND -73.9e0
GROUP BY 1
