-- The same rows as the batch join.
SELECT reading_id, station_id, date, aqi, co2_ppm, weather_id, city, temp_c, humidity, precip_mm
FROM join_weather
