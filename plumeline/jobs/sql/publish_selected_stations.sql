-- The dataset of a run over the requested stations.
-- with run_readings as filter_stations
-- with run_weather as requested_weather
SELECT * FROM publish_final_enriched
