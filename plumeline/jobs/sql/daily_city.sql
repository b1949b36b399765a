-- City-day means with the CO2 average over seven rows and its change.
SELECT * EXCLUDE (change), CASE WHEN abs(change) > 1e-9 THEN change ELSE 0 END AS co2_7d_delta
FROM (
  SELECT *, co2_7d_ma - lag(co2_7d_ma) OVER (PARTITION BY city ORDER BY date) AS change
  FROM (
    SELECT *,
      avg(avg_co2_ppm) OVER (PARTITION BY city ORDER BY date ROWS 6 PRECEDING) AS co2_7d_ma
    FROM daily_city_avg
  )
)
