-- The published dataset.
SELECT * EXCLUDE (reading_id) REPLACE (CAST(date AS TEXT) AS date) FROM attach_daily_kpis
