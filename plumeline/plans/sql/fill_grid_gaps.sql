-- The complete grid, with medians over its own weather rows in the gaps.
SELECT station_id, date, coalesce(w.city, s.city, 'Unknown') AS city,
  coalesce(temp_c, median(temp_c) OVER ()) AS temp_c,
  coalesce(humidity, median(humidity) OVER ()) AS humidity,
  coalesce(precip_mm, median(precip_mm) OVER ()) AS precip_mm,
  weather_id IS NULL AS is_filled
FROM station_date_grid
JOIN stations AS s USING (station_id)
LEFT JOIN kept_weather AS w USING (station_id, date)
