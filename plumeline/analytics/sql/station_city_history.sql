-- The periods in which a station's weather rows name one city.
SELECT station_id, min(date) AS valid_from,
  lead(min(date)) OVER (PARTITION BY station_id ORDER BY min(date)) - 1 AS valid_to,
  city, count(*) AS observed_days
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date)
    - row_number() OVER (PARTITION BY station_id, city ORDER BY date) AS stretch
  FROM kept_weather
  WHERE station_id IS NOT NULL AND date IS NOT NULL AND city NOT IN ('', 'Unknown')
)
GROUP BY station_id, city, stretch
