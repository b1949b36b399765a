-- Every reading with a proper date and finite numbers.
SELECT reading_id, station_id,
  CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
       THEN TRY_CAST(left(date, 10) AS DATE) END AS date,
  CASE WHEN regexp_full_match(aqi, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(aqi AS DOUBLE)) THEN TRY_CAST(aqi AS DOUBLE) END AS aqi,
  CASE WHEN regexp_full_match(co2_ppm, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(co2_ppm AS DOUBLE)) THEN TRY_CAST(co2_ppm AS DOUBLE) END AS co2_ppm,
  CASE WHEN isfinite(pm25) THEN pm25 END AS pm25,
  CASE WHEN isfinite(pm10) THEN pm10 END AS pm10,
  CASE WHEN isfinite(o3) THEN o3 END AS o3,
  loaded_at
FROM air_quality
