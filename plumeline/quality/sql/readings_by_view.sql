-- The kept readings with their cities, as first published and as they finally stand.
WITH views(view, grace) AS (VALUES ('first', 1), ('final', NULL)),
known_readings AS (
  SELECT view, typed_readings.*
  FROM typed_readings JOIN views ON grace IS NULL OR CAST(loaded_at AS DATE) - date <= grace
  WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY view, station_id, date ORDER BY reading_id) = 1
),
known_weather AS (
  SELECT view, typed_weather.*
  FROM typed_weather JOIN views ON grace IS NULL OR CAST(loaded_at AS DATE) - date <= grace
  QUALIFY row_number() OVER (PARTITION BY view, station_id, date ORDER BY weather_id) = 1
)
SELECT r.view, coalesce(w.city, 'Unknown') AS city, r.date, reading_id, aqi, co2_ppm
FROM known_readings AS r
LEFT JOIN known_weather AS w
  ON r.view = w.view AND r.station_id IS NOT DISTINCT FROM w.station_id AND r.date = w.date
