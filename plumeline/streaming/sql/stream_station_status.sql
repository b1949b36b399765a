-- Each station's first reading on its latest date, with totals over all its rows.
SELECT station_id, count(*) OVER station AS row_count,
  max(loaded_at) OVER station AS last_loaded_at, date AS last_date, aqi,
  CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
       WHEN aqi <= 150 THEN 'Unhealthy for SG' ELSE 'Unhealthy+' END AS aqi_bucket
FROM typed_readings
WHERE station_id IS NOT NULL AND date IS NOT NULL
WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (station ORDER BY date DESC, reading_id) = 1
