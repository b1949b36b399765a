-- Each city's verdict on its latest date.
SELECT * EXCLUDE (date) FROM alignment_daily
QUALIFY date = max(date) OVER (PARTITION BY city)
