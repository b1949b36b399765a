-- Per station-day, the weather row that was loaded last.
SELECT station_id, date, weather_id, coalesce(city, 'Unknown') AS city, lat, lon, temp_c,
  CAST(printf('%.1f', temp_c * 9 / 5 + 32) AS DOUBLE) AS temp_f, humidity, precip_mm
FROM typed_weather
WHERE station_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY station_id, date ORDER BY loaded_at DESC, weather_id DESC
) = 1
