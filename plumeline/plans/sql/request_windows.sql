-- Each request's mode and the bounds of its window.
SELECT run_id, mode,
  CASE mode WHEN 'default' THEN run_date - 13 WHEN 'given' THEN TRY_CAST(start_date AS DATE)
  END AS first_day,
  CASE mode WHEN 'default' THEN run_date WHEN 'given' THEN TRY_CAST(end_date AS DATE)
  END AS last_day,
  CASE WHEN last_day < first_day THEN 0 ELSE last_day - first_day + 1 END AS days
FROM (
  SELECT *,
    CASE WHEN coalesce(start_date, '') = '' OR coalesce(end_date, '') = '' THEN 'default'
         WHEN length(start_date) = 10 AND CAST(TRY_CAST(start_date AS DATE) AS TEXT) = start_date
          AND length(end_date) = 10 AND CAST(TRY_CAST(end_date AS DATE) AS TEXT) = end_date
         THEN 'given' ELSE 'invalid' END AS mode
  FROM run_requests
)
