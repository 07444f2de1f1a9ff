-- All licence/venue pairs within 20 m (brute-force cross product).
SELECT l.license_s_no, v.id, 2 * 6371008.8e0 * asin(sqrt(least(pow(sin(radians(v.lat - l.latitude) / 2), 2) + cos(radians(l.latitude)) * cos(radians(v.lat)) * pow(sin(radians(v.lon - l.longitude) / 2), 2), 1.0e0))) AS distance_m
FROM licences l, venue_directory v
WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND v.lat IS NOT NULL AND v.lon IS NOT NULL
  AND 2 * 6371008.8e0 * asin(sqrt(least(pow(sin(radians(v.lat - l.latitude) / 2), 2) + cos(radians(l.latitude)) * cos(radians(v.lat)) * pow(sin(radians(v.lon - l.longitude) / 2), 2), 1.0e0))) <= 20.0e0
