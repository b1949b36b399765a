-- The days that each feed has per station.
SELECT station_id, count(in_register) > 0 AS registered,
  count(date) FILTER (in_air) AS air_days, count(date) FILTER (in_weather) AS weather_days,
  count(date) FILTER (in_air AND in_weather) AS both_days,
  min(date) AS first_date, max(date) AS last_date,
  both_days / (last_date - first_date + 1) AS completeness
FROM (SELECT DISTINCT station_id, date, true AS in_air FROM typed_readings)
FULL JOIN (SELECT DISTINCT station_id, date, true AS in_weather FROM weather)
  USING (station_id, date)
FULL JOIN (SELECT station_id, true AS in_register FROM stations) USING (station_id)
WHERE station_id IS NOT NULL
GROUP BY station_id
