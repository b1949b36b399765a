-- The reading with the highest id of each station-day.
SELECT station_id, date, reading_id, aqi, co2_ppm, pm25, pm10, o3
FROM typed_readings
WHERE station_id IS NOT NULL AND date IS NOT NULL
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station_id, date)
