-- Each station-day's first reading beside its first weather row.
SELECT r.* EXCLUDE (loaded_at, reading_rows), weather_id, coalesce(w.city, 'Unknown') AS city,
  lat, lon, temp_c, temp_f, humidity, precip_mm,
  reading_rows, coalesce(w.weather_rows, 0) AS weather_rows
FROM kept_readings AS r
LEFT JOIN kept_weather AS w
  ON r.station_id IS NOT DISTINCT FROM w.station_id AND r.date IS NOT DISTINCT FROM w.date
