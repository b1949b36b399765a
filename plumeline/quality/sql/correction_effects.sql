-- The last correction of each station-day beside its first reading.
SELECT station_id, date, update_id, u.aqi AS new_aqi, u.co2_ppm AS new_co2_ppm,
  reading_id, r.aqi AS old_aqi, r.co2_ppm AS old_co2_ppm,
  CASE WHEN reading_id IS NULL THEN 'adds'
       WHEN r.aqi IS NOT NULL AND u.aqi IS NULL THEN 'erases'
       WHEN r.co2_ppm IS NOT NULL AND u.co2_ppm IS NULL THEN 'erases'
       WHEN r.aqi IS DISTINCT FROM u.aqi OR r.co2_ppm IS DISTINCT FROM u.co2_ppm THEN 'changes'
       ELSE 'repeats' END AS effect
FROM typed_updates AS u
LEFT JOIN kept_readings AS r USING (station_id, date)
WHERE station_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY update_id DESC) = 1
