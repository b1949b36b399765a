-- The dataset of a run on the service's records, with Fahrenheit from the filled Celsius.
-- with run_weather as service_weather
SELECT * REPLACE (CAST(printf('%.1f', temp_c * 9 / 5 + 32) AS DOUBLE) AS temp_f)
FROM publish_final_enriched
