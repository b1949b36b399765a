-- The row count of each stage of a run.
SELECT 'air_quality' AS stage, count(*) AS row_count FROM air_quality
UNION ALL SELECT 'weather', count(*) FROM weather
UNION ALL SELECT 'renewable_shares', count(*) FROM renewable_shares
UNION ALL SELECT 'joined', count(*) FROM pairings
UNION ALL SELECT 'final_enriched', count(*) FROM publish_final_enriched
UNION ALL SELECT 'daily_city', count(*) FROM daily_city
UNION ALL SELECT 'aqi_categories', count(*) FROM aqi_categories
UNION ALL SELECT 'alignment', count(*) FROM alignment
