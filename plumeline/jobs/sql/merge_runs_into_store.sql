-- The enriched daily table of a store into which all rows have been merged.
-- with run_readings as stored_readings
-- with run_weather as upsert_weather_by_station
SELECT * FROM replace_store_tables
