-- Every day from the first to the last weather date.
SELECT CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date
FROM (SELECT min(date) AS first_date, max(date) AS last_date FROM weather)
