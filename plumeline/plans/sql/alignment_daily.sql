-- The clean-energy verdict per city and date.
SELECT city, date, avg_aqi, renewable_share,
  CASE WHEN renewable_share >= 0.5 AND avg_aqi <= 100 THEN 'Aligned'
       ELSE 'Needs Improvement' END AS clean_energy_alignment
FROM daily_city_avg
JOIN (SELECT DISTINCT city, renewable_share FROM enriched) USING (city)
