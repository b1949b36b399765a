-- The same rows as the batch report.
SELECT * FROM aqi_categories
