-- Licences matched to the nearest restaurant or nightlife venue within 20 m; one record per venue.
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
)
SELECT id, name, rating, review_count, categories, address, orig_add, lat, long FROM enriched
