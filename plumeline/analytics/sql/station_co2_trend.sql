-- The CO2 trend of each station.
SELECT * EXCLUDE (change), CASE WHEN abs(change) > 1e-9 THEN change ELSE 0 END AS co2_7d_delta
FROM (
  SELECT *, co2_7d_ma - lag(co2_7d_ma) OVER (PARTITION BY station_id ORDER BY date) AS change
  FROM (
    SELECT station_id, date, co2_ppm,
      avg(co2_ppm) OVER (PARTITION BY station_id ORDER BY date ROWS 6 PRECEDING) AS co2_7d_ma
    FROM kept_readings
    WHERE station_id IS NOT NULL AND date IS NOT NULL
  )
)
