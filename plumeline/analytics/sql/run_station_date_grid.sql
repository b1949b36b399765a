-- The expected station-days and whether they have a reading.
SELECT run_id, station_id, date, reading_id IS NOT NULL AS has_reading FROM requested_days
