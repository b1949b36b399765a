-- The station-days that one side lacks, or whose first temperatures differ.
SELECT station_id, date,
  CASE WHEN weather_id IS NULL THEN 'api_only' WHEN response_id IS NULL THEN 'stored_only'
       WHEN (a.temp_c IS NULL) <> (w.temp_c IS NULL) OR abs(a.temp_c - w.temp_c) > 0.001
       THEN 'differs' END AS finding,
  a.temp_c AS api_temp_c, w.temp_c AS stored_temp_c
FROM (
  SELECT * FROM ingest_api_weather
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY response_id, position) = 1
) AS a
FULL JOIN kept_weather AS w USING (station_id, date)
WHERE station_id IS NOT NULL AND date IS NOT NULL AND finding IS NOT NULL
