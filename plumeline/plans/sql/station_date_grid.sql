-- Every registered station on every day of the weather table's range.
SELECT station_id, unnest((SELECT list(date) FROM date_spine)) AS date FROM stations
