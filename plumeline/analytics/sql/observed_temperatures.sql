-- The station-days with a plausible temperature.
SELECT station_id, date, temp_c FROM kept_weather
WHERE station_id IS NOT NULL AND date IS NOT NULL AND temp_c BETWEEN -90 AND 60
