-- Rows per feed and delay, with the running share.
SELECT source, CAST(CAST(loaded_at AS DATE) - date AS INTEGER) AS delay_days, count(*) AS row_count,
  sum(count(*)) OVER (PARTITION BY source ORDER BY delay_days)
    / sum(count(*)) OVER (PARTITION BY source) AS cumulative_share
FROM (
  SELECT 'air_quality' AS source, date, loaded_at FROM typed_readings
  UNION ALL
  SELECT 'weather', date, loaded_at FROM weather
)
WHERE date IS NOT NULL
GROUP BY source, delay_days
