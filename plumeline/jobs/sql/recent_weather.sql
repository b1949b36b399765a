-- The weather of the 14 days that end on 2024-03-31.
SELECT * FROM typed_weather WHERE date BETWEEN DATE '2024-03-18' AND DATE '2024-03-31'
