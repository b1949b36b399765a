-- Stretches of at least five consecutive days with one CO2 value.
SELECT station_id, min(date) AS first_date, max(date) AS last_date,
  CAST(count(*) AS INTEGER) AS days, co2_ppm
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, co2_ppm ORDER BY date) AS occurrence
  FROM kept_readings
  WHERE station_id IS NOT NULL AND date IS NOT NULL AND co2_ppm IS NOT NULL
)
GROUP BY station_id, co2_ppm, date - CAST(occurrence AS INTEGER)
HAVING count(*) >= 5
