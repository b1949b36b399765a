-- The service's last record for each station-day.
SELECT station_id, date, * EXCLUDE (station_id, date)
FROM ingest_api_weather
WHERE station_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY station_id, date ORDER BY response_id DESC, position DESC
) = 1
