-- Every station-day that a request expects, with its first reading if it has one.
SELECT run_id, station_id, date, reading_id, aqi, co2_ppm
FROM (SELECT DISTINCT run_id, station_id FROM parse_station_lists)
JOIN (
  SELECT run_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date
  FROM request_windows
) USING (run_id)
LEFT JOIN kept_readings USING (station_id, date)
