-- Per station-day, the last correction, or else the last reading.
SELECT station_id, date, aqi, co2_ppm, pm25, pm10, o3,
  CASE WHEN update_id IS NULL THEN 'reading' ELSE 'update' END AS origin,
  coalesce(update_id, reading_id) AS source_id
FROM (SELECT * FROM typed_readings UNION ALL BY NAME SELECT * FROM typed_updates)
WHERE station_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY station_id, date ORDER BY update_id DESC NULLS LAST, reading_id DESC
) = 1
