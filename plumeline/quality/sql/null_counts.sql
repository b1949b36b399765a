-- Per column, the stored nulls and the values that cleaning turns into nulls.
SELECT 'air_quality' AS table_name, column_name,
  (SELECT count(*) FROM air_quality) AS row_count,
  (SELECT count(*) FROM air_quality) - filled AS null_count,
  filled - readable AS unreadable_count
FROM (
  UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (reading_id, loaded_at))) FROM air_quality)
  ON COLUMNS(*) INTO NAME column_name VALUE filled
)
JOIN (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM typed_readings)
  ON COLUMNS(*) INTO NAME column_name VALUE readable
) USING (column_name)
UNION ALL
SELECT 'weather' AS table_name, column_name,
  (SELECT count(*) FROM weather) AS row_count,
  (SELECT count(*) FROM weather) - filled AS null_count,
  filled - readable AS unreadable_count
FROM (
  UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (weather_id, loaded_at))) FROM weather)
  ON COLUMNS(*) INTO NAME column_name VALUE filled
)
JOIN (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM typed_weather)
  ON COLUMNS(*) INTO NAME column_name VALUE readable
) USING (column_name)
UNION ALL
SELECT 'renewable_shares' AS table_name, column_name,
  (SELECT count(*) FROM renewable_shares) AS row_count,
  (SELECT count(*) FROM renewable_shares) - filled AS null_count,
  filled - readable AS unreadable_count
FROM (
  UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (line_no))) FROM renewable_shares)
  ON COLUMNS(*) INTO NAME column_name VALUE filled
)
JOIN (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM typed_shares)
  ON COLUMNS(*) INTO NAME column_name VALUE readable
) USING (column_name)
