-- The station-days with more than one reading.
SELECT min(reading_id) AS kept_reading_id, station_id, date, count(*) AS row_count,
  max(reading_id) AS last_reading_id, count(DISTINCT (aqi, co2_ppm)) AS versions,
  coalesce(min(reading_id) FILTER (aqi IS NOT NULL) > min(reading_id), false) AS loses_aqi
FROM typed_readings
GROUP BY station_id, date
HAVING count(*) > 1
