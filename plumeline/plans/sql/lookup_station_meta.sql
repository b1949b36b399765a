-- Every reading with the register's city and coordinates.
SELECT reading_id, r.station_id, s.station_id IS NOT NULL AS registered,
  coalesce(city, 'Unknown') AS city,
  CASE WHEN isfinite(lat) THEN lat END AS lat,
  CASE WHEN isfinite(lon) THEN lon END AS lon
FROM air_quality AS r
LEFT JOIN stations AS s ON r.station_id = s.station_id
