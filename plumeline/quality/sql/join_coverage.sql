-- Per date, the station-days in both feeds or in one, and the rows of their plain join.
SELECT date, count(*) FILTER (pairs > 0 AND has_weather) AS matched,
  count(*) FILTER (NOT has_weather) AS air_only, count(*) FILTER (pairs = 0) AS weather_only,
  CAST(sum(pairs) AS BIGINT) AS joined_rows
FROM (
  SELECT coalesce(r.station_id, w.station_id), coalesce(r.date, w.date) AS date,
    count(reading_id) AS pairs, count(weather_id) > 0 AS has_weather
  FROM typed_readings AS r
  FULL JOIN weather AS w
    ON r.station_id IS NOT DISTINCT FROM w.station_id AND r.date IS NOT DISTINCT FROM w.date
  GROUP BY 1, 2
)
GROUP BY date
