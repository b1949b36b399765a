-- The service's records in the shape of stored weather.
SELECT [response_id, position] AS weather_id, *, NULL AS temp_f FROM ingest_api_weather
