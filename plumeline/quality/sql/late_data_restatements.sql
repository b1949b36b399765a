-- The city-days whose kept readings differ between the first and the final view.
SELECT city, date,
  count(*) FILTER (WHERE first.view IS NULL) AS added,
  count(*) FILTER (WHERE final.view IS NULL) AS removed,
  avg(first.aqi) AS first_avg_aqi, avg(first.co2_ppm) AS first_avg_co2_ppm,
  avg(final.aqi) AS final_avg_aqi, avg(final.co2_ppm) AS final_avg_co2_ppm
FROM (SELECT * FROM readings_by_view WHERE view = 'first') AS first
FULL JOIN (SELECT * FROM readings_by_view WHERE view = 'final') AS final USING (city, date, reading_id)
GROUP BY city, date
HAVING added + removed > 0
