-- The enriched daily table, with station names and categories.
SELECT station_id, date, name, aqi, co2_ppm, pm25, pm10, o3,
  CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
       WHEN aqi <= 150 THEN 'Unhealthy for SG' ELSE 'Unhealthy+' END AS category,
  city, lat, lon, temp_c, temp_f, humidity, precip_mm, renewable_share,
  avg_aqi, co2_7d_ma, co2_7d_delta
FROM attach_daily_kpis
LEFT JOIN (SELECT station_id, name FROM stations) USING (station_id)
