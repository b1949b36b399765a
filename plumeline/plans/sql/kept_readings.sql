-- The first reading of each station-day, null keys included, and how many it had.
SELECT *, count(*) OVER (PARTITION BY station_id, date) AS reading_rows
FROM typed_readings
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY reading_id) = 1
