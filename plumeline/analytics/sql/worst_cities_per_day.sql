-- The ten known cities with the highest mean AQI per date.
SELECT date,
  CAST(row_number() OVER (PARTITION BY date ORDER BY avg(aqi) DESC, city) AS INTEGER) AS position,
  city, avg(aqi) AS avg_aqi, count(*) AS station_days
FROM join_weather
WHERE date IS NOT NULL AND aqi IS NOT NULL AND city <> 'Unknown'
GROUP BY date, city
QUALIFY position <= 10
