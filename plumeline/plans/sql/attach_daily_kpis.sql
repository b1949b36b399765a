-- The enriched rows with the KPIs of their city and date.
SELECT e.*, avg_aqi, co2_7d_ma, co2_7d_delta
FROM enriched AS e
LEFT JOIN daily_city AS d ON e.city = d.city AND e.date = d.date
