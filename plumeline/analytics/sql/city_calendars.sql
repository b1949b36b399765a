-- Every day from each city's first to its last, with that day's mean CO2 if it has one.
SELECT city, date, avg_co2_ppm
FROM (
  SELECT city, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM daily_city_avg
  GROUP BY city
)
LEFT JOIN daily_city_avg USING (city, date)
