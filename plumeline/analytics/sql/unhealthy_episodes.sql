-- Stretches of consecutive days with a mean AQI above 100.
SELECT city, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days,
  max(avg_aqi) AS peak_aqi, first(date ORDER BY avg_aqi DESC, date) AS peak_date
FROM (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS stretch
  FROM daily_city_avg
  WHERE avg_aqi > 100
)
GROUP BY city, stretch
