-- The station-days of the grid that have no weather row.
SELECT * FROM station_date_grid ANTI JOIN weather USING (station_id, date)
