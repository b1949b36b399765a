-- The lines of the three reports in their reading order.
SELECT 'daily_city' AS report, row_number() OVER (ORDER BY city, date) AS position, city,
  CAST(date AS TEXT) AS detail
FROM daily_city
UNION ALL
SELECT 'aqi_categories', row_number() OVER (ORDER BY city, aqi_bucket), city, aqi_bucket
FROM aqi_categories
UNION ALL
SELECT 'alignment', row_number() OVER (ORDER BY latest, city), city, clean_energy_alignment
FROM alignment
JOIN (SELECT city, max(date) AS latest FROM daily_city GROUP BY city) USING (city)
