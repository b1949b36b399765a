-- The city KPIs of the corrected readings, computed from scratch.
-- with run_readings as corrected_readings
SELECT * FROM daily_city
