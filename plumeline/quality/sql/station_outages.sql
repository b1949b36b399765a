-- The gaps between a station's successive reporting days.
SELECT station_id, date + 1 AS gap_start, next_date - 1 AS gap_end,
  CAST(next_date - date - 1 AS INTEGER) AS gap_days
FROM (
  SELECT *, lead(date) OVER (PARTITION BY station_id ORDER BY date) AS next_date
  FROM kept_readings
  WHERE station_id IS NOT NULL AND date IS NOT NULL
)
WHERE next_date - date > 1
