-- Each stretch of missing days, cut into windows of 14.
SELECT station_id, min(date) AS date_from, max(date) AS date_to, CAST(count(*) AS INTEGER) AS days
FROM (
  SELECT *, (row_number() OVER (PARTITION BY station_id, stretch ORDER BY date) - 1) // 14 AS part
  FROM (
    SELECT *,
      date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS stretch
    FROM missing_station_days
  )
)
GROUP BY station_id, stretch, part
