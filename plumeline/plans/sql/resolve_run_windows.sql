-- Each request's window, with its bounds as text.
SELECT run_id, mode, CAST(first_day AS TEXT) AS window_start, CAST(last_day AS TEXT) AS window_end,
  CAST(days AS INTEGER) AS days
FROM request_windows
