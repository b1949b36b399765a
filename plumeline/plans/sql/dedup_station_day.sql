-- The first reading of each station-day with its category.
SELECT station_id, date, * EXCLUDE (station_id, date, reading_rows),
  CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
       WHEN aqi <= 150 THEN 'Unhealthy for SG' ELSE 'Unhealthy+' END AS aqi_bucket
FROM kept_readings
