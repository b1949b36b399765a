-- Coverage and means per request.
SELECT run_id, count(date) AS expected_days, count(reading_id) AS reported_days,
  avg(aqi) AS avg_aqi, avg(co2_ppm) AS avg_co2_ppm
FROM run_requests
LEFT JOIN requested_days USING (run_id)
GROUP BY run_id
