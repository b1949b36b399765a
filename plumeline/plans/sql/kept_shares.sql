-- The first line of each city in the share file.
SELECT * FROM typed_shares
WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY line_no) = 1
