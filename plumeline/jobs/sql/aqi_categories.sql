-- Station-days per city and air-quality category.
SELECT city,
  CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
       WHEN aqi <= 150 THEN 'Unhealthy for SG' ELSE 'Unhealthy+' END AS aqi_bucket,
  count(*) AS days_in_bucket
FROM enriched
GROUP BY ALL
