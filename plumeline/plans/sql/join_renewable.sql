-- The enriched columns that the KPIs use.
SELECT reading_id, station_id, date, aqi, co2_ppm, city, renewable_share FROM enriched
