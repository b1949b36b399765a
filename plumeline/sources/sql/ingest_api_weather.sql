-- The records among the first 5,000 elements of each successful response.
SELECT * FROM service_records WHERE position <= 5000
