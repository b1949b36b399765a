-- Mean AQI and CO2 per city and date.
SELECT city, date, avg(aqi) AS avg_aqi, avg(co2_ppm) AS avg_co2_ppm
FROM enriched
WHERE date IS NOT NULL
GROUP BY city, date
