-- Every weather row with its columns that are out of range.
SELECT weather_id,
  list_filter([
    CASE WHEN lat NOT BETWEEN -90 AND 90 THEN 'lat' END,
    CASE WHEN lon NOT BETWEEN -180 AND 180 THEN 'lon' END,
    CASE WHEN temp_c NOT BETWEEN -90 AND 60 THEN 'temp_c' END,
    CASE WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity' END,
    CASE WHEN precip_mm NOT BETWEEN 0 AND 2000 THEN 'precip_mm' END
  ], lambda rule: rule IS NOT NULL) AS violations,
  len(violations) = 0 AS is_valid
FROM typed_weather
