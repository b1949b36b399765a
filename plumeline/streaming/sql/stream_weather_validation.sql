-- Weather rows per hour of arrival and verdict.
SELECT date_trunc('hour', loaded_at) AS hour_start,
  count(*) FILTER (has_key AND is_valid) AS accepted,
  count(*) FILTER (NOT has_key) AS bad_key,
  count(*) FILTER (has_key AND NOT is_valid) AS out_of_range,
  count(*) - count(temp_c) AS null_temp_c
FROM (
  SELECT *, date IS NOT NULL AND coalesce(trim(station_id, ' '), '') <> '' AS has_key
  FROM typed_weather
)
JOIN validate_weather_ranges USING (weather_id)
GROUP BY hour_start
