-- Means over the station-days of the cities in each band of share.
SELECT
  CASE WHEN renewable_share IS NULL OR renewable_share NOT BETWEEN 0 AND 1 THEN 'unknown'
       WHEN renewable_share < 0.25 THEN 'low' WHEN renewable_share < 0.5 THEN 'medium'
       WHEN renewable_share < 0.75 THEN 'high' ELSE 'very_high' END AS band,
  count(DISTINCT city) AS city_count, count(*) AS station_days,
  avg(aqi) AS avg_aqi, avg(co2_ppm) AS avg_co2_ppm
FROM join_weather
LEFT JOIN kept_shares USING (city)
GROUP BY band
