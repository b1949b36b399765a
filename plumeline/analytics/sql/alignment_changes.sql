-- The first row of every stretch of equal verdicts but a city's first.
SELECT city, first_date AS date, lag(last_date) OVER by_date AS previous_date,
  clean_energy_alignment, avg_aqi, lag(size) OVER by_date AS held_rows
FROM (
  SELECT city, clean_energy_alignment, min(date) AS first_date, max(date) AS last_date,
    count(*) AS size, first(avg_aqi ORDER BY date) AS avg_aqi
  FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY date)
      - row_number() OVER (PARTITION BY city, clean_energy_alignment ORDER BY date) AS stretch
    FROM alignment_daily
  )
  GROUP BY city, clean_energy_alignment, stretch
)
WINDOW by_date AS (PARTITION BY city ORDER BY first_date)
QUALIFY previous_date IS NOT NULL
