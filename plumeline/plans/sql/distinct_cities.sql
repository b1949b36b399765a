-- The weather table's cities, numbered in order.
SELECT city, row_number() OVER (ORDER BY city) AS position
FROM (SELECT DISTINCT city FROM weather WHERE city IS NOT NULL)
