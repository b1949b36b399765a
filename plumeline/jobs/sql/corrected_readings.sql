-- The last correction of each corrected station-day, and the readings of all others.
SELECT * RENAME (update_id AS reading_id) FROM typed_updates
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY update_id DESC) = 1
UNION ALL
SELECT * FROM typed_readings AS r
ANTI JOIN typed_updates AS u
  ON r.station_id IS NOT DISTINCT FROM u.station_id AND r.date IS NOT DISTINCT FROM u.date
