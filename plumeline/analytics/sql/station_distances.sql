-- Haversine distances. A tenth of a degree of latitude is more than the 10 km that matter.
SELECT a.station_id, b.station_id AS other_id,
  2 * 6371000 * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
  ))) AS metres
FROM placed_stations AS a
JOIN placed_stations AS b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
WHERE metres < 10001
