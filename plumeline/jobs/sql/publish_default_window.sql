-- The dataset of a run over the 14 days that end on 2024-03-31.
-- with run_readings as filter_date_window
-- with run_weather as recent_weather
SELECT * FROM publish_final_enriched
