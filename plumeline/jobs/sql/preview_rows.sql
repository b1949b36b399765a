-- The ten published rows with the lowest reading ids.
SELECT CAST(row_number() OVER (ORDER BY reading_id) AS INTEGER) AS position,
  * EXCLUDE (reading_id) REPLACE (CAST(date AS TEXT) AS date)
FROM attach_daily_kpis
QUALIFY position <= 10
