-- The weather of stations that some request names.
SELECT * FROM typed_weather WHERE station_id IN (SELECT station_id FROM parse_station_lists)
