-- Stored weather, and the service's records for the dates that it lacks.
SELECT 'stored' AS source, weather_id AS source_id, 1 AS position,
  station_id, date, city, lat, lon, temp_c, humidity, precip_mm
FROM typed_weather
WHERE date IS NOT NULL
UNION ALL
SELECT 'api', *
FROM ingest_api_weather AS api
WHERE date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM weather WHERE weather.date = api.date)
