-- Missing temperatures, the date range and the number of missing station-days.
SELECT count(*) - count(temp_c) AS null_temp_c, count(*) - count(temp_f) AS null_temp_f,
  min(date) AS first_date, max(date) AS last_date,
  (SELECT count(*) FROM missing_station_days) AS missing_pairs
FROM typed_weather
