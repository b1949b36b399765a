-- The weather rows whose temperatures disagree.
SELECT weather_id, w.temp_c, w.temp_f, f.temp_f AS expected_f,
  CASE WHEN w.temp_f IS NULL THEN 'missing_f' WHEN w.temp_c IS NULL THEN 'missing_c'
       ELSE 'mismatch' END AS problem
FROM typed_weather AS w
JOIN add_fahrenheit AS f USING (weather_id)
WHERE (w.temp_c IS NULL) <> (w.temp_f IS NULL) OR abs(w.temp_f - f.temp_f) > 0.000001
