-- The rows and stations of every day in range.
SELECT date, count(weather_id) AS weather_rows, count(DISTINCT station_id) AS station_count
FROM date_spine
LEFT JOIN weather USING (date)
GROUP BY date
