-- Fahrenheit for every weather row; printf works on the exact binary value.
SELECT weather_id, temp_c, CAST(printf('%.1f', temp_c * 9 / 5 + 32) AS DOUBLE) AS temp_f
FROM typed_weather
