-- For station-days without weather, the nearest station with a temperature that day.
SELECT n.station_id, n.date, donor_id, distance_m, temp_c
FROM (
  SELECT station_id, date FROM kept_readings
  SEMI JOIN placed_stations USING (station_id)
  ANTI JOIN weather USING (station_id, date)
  WHERE date IS NOT NULL
) AS n
LEFT JOIN (
  SELECT d.station_id, date, other_id AS donor_id, round(metres)::INTEGER AS distance_m, temp_c
  FROM station_distances AS d
  JOIN kept_weather AS w ON w.station_id = d.other_id
  WHERE temp_c IS NOT NULL AND round(metres) <= 10000
) AS offers ON n.station_id = offers.station_id AND n.date = offers.date
QUALIFY row_number() OVER (PARTITION BY n.station_id, n.date ORDER BY distance_m, donor_id) = 1
