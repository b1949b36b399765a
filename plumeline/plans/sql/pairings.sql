-- Every reading with every weather row of its station-day and every share line of that city.
SELECT r.* EXCLUDE (loaded_at), weather_id, line_no, coalesce(w.city, 'Unknown') AS city,
  lat, lon, temp_c, temp_f, humidity, precip_mm, renewable_share
FROM run_readings AS r
LEFT JOIN run_weather AS w
  ON r.station_id IS NOT DISTINCT FROM w.station_id AND r.date IS NOT DISTINCT FROM w.date
LEFT JOIN typed_shares AS s ON s.city = coalesce(w.city, 'Unknown')
