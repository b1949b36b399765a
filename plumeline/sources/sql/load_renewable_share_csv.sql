-- The share lines after a trip through CSV, in which an empty city is a missing one.
SELECT line_no, nullif(city, '') AS city, renewable_share FROM typed_shares
