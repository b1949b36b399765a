-- Stored weather, and all of the service's records for the dates that it lacks.
SELECT [weather_id, 1] AS weather_id, * EXCLUDE (weather_id, loaded_at), 'stored' AS weather_source
FROM typed_weather
WHERE date IS NOT NULL
UNION ALL BY NAME
SELECT [response_id, position] AS weather_id, * EXCLUDE (response_id, position),
  'api' AS weather_source
FROM service_records AS api
WHERE date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM weather WHERE weather.date = api.date)
