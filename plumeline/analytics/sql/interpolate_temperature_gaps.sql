-- Each station's days, on the line between the observed days around them.
SELECT d.station_id, d.date,
  CASE WHEN a.date = b.date THEN a.temp_c
       ELSE a.temp_c + (b.temp_c - a.temp_c) * (d.date - a.date) / (b.date - a.date) END AS temp_c,
  a.date <> b.date AS is_filled
FROM (
  SELECT station_id,
    CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM observed_temperatures
  GROUP BY station_id
) AS d
ASOF JOIN observed_temperatures AS a ON d.station_id = a.station_id AND d.date >= a.date
ASOF JOIN observed_temperatures AS b ON d.station_id = b.station_id AND d.date <= b.date
