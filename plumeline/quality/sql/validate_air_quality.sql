-- The readings that break a rule, with all rules broken.
SELECT reading_id,
  list_filter([
    CASE WHEN coalesce(trim(raw.station_id, ' '), '') = '' THEN 'station_id' END,
    CASE WHEN typed.date IS NULL THEN 'date' END,
    CASE WHEN raw.aqi IS NOT NULL AND typed.aqi IS NULL THEN 'aqi_text' END,
    CASE WHEN typed.aqi NOT BETWEEN 0 AND 500 THEN 'aqi_range' END,
    CASE WHEN raw.co2_ppm IS NOT NULL AND typed.co2_ppm IS NULL THEN 'co2_text' END,
    CASE WHEN typed.co2_ppm NOT BETWEEN 250 AND 5000 THEN 'co2_range' END,
    CASE WHEN typed.pm25 < 0 THEN 'pm25' END,
    CASE WHEN typed.pm10 < 0 THEN 'pm10' END,
    CASE WHEN typed.o3 < 0 THEN 'o3' END
  ], lambda rule: rule IS NOT NULL) AS violations
FROM air_quality AS raw
JOIN typed_readings AS typed USING (reading_id)
WHERE len(violations) > 0
