-- The first weather row of each station-day, null keys included, and how many it had.
SELECT *, count(*) OVER (PARTITION BY station_id, date) AS weather_rows
FROM typed_weather
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY weather_id) = 1
