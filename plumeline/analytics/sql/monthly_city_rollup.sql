-- Totals by city and month, by each alone, and overall.
SELECT ['city_month', 'city', 'month', 'all'][grouping(city, month) + 1] AS level, city, month,
  count(*) AS station_days, count(DISTINCT station_id) AS station_count,
  avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, avg(co2_ppm) AS avg_co2_ppm
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM join_weather WHERE date IS NOT NULL)
GROUP BY CUBE (city, month)
HAVING count(*) > 0
