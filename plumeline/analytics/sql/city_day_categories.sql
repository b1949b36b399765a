-- Each city's days by the category of their mean AQI.
SELECT city, count(*) FILTER (avg_aqi <= 50) AS good_days,
  count(*) FILTER (avg_aqi > 50 AND avg_aqi <= 100) AS moderate_days,
  count(*) FILTER (avg_aqi > 100 AND avg_aqi <= 150) AS sensitive_days,
  count(*) FILTER (avg_aqi > 150) AS unhealthy_days,
  count(*) FILTER (avg_aqi IS NULL) AS no_data_days
FROM daily_city_avg
GROUP BY city
