-- The dataset of a run that falls back for its weather, with the source of each kept weather row.
-- with run_weather as fallback_weather
SELECT p.*, weather_source
FROM publish_final_enriched AS p
LEFT JOIN (SELECT DISTINCT station_id, date, weather_source FROM fallback_weather) AS w
  ON p.station_id IS NOT DISTINCT FROM w.station_id AND p.date = CAST(w.date AS TEXT)
