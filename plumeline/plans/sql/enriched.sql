-- The first pairing of each station-day, filled with medians over all pairings.
SELECT * EXCLUDE (weather_id, line_no) REPLACE (
  coalesce(temp_c, (SELECT median(temp_c) FROM pairings)) AS temp_c,
  coalesce(humidity, (SELECT median(humidity) FROM pairings)) AS humidity,
  coalesce(precip_mm, (SELECT median(precip_mm) FROM pairings)) AS precip_mm,
  coalesce(renewable_share, (SELECT median(renewable_share) FROM pairings)) AS renewable_share
)
FROM pairings
QUALIFY row_number() OVER (
  PARTITION BY station_id, date ORDER BY reading_id, weather_id, line_no
) = 1
