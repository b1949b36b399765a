-- The first default, untouched.
SELECT reading_id, station_id, date, aqi, co2_ppm FROM air_quality
