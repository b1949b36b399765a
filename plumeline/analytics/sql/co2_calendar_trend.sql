-- The CO2 trend over seven calendar days.
SELECT * EXCLUDE (change), CASE WHEN abs(change) > 1e-9 THEN change ELSE 0 END AS co2_7d_delta
FROM (
  SELECT *, co2_7d_ma - lag(co2_7d_ma) OVER (PARTITION BY city ORDER BY date) AS change
  FROM (
    SELECT *,
      CAST(count(avg_co2_ppm) OVER (PARTITION BY city ORDER BY date ROWS 6 PRECEDING) AS INTEGER)
        AS days_used,
      avg(avg_co2_ppm) OVER (PARTITION BY city ORDER BY date ROWS 6 PRECEDING) AS co2_7d_ma
    FROM city_calendars
  )
)
