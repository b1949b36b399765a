-- Every weather row with finite numbers.
SELECT weather_id, station_id, date, city,
  CASE WHEN isfinite(lat) THEN lat END AS lat,
  CASE WHEN isfinite(lon) THEN lon END AS lon,
  CASE WHEN isfinite(temp_c) THEN temp_c END AS temp_c,
  CASE WHEN isfinite(temp_f) THEN temp_f END AS temp_f,
  CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
  CASE WHEN isfinite(precip_mm) THEN precip_mm END AS precip_mm,
  loaded_at
FROM weather
