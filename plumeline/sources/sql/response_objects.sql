-- The objects in the lists of successful responses.
SELECT *
FROM (
  SELECT response_id, date_from, fetched_at,
    unnest(items) AS item, generate_subscripts(items, 1) AS position
  FROM response_lists
  WHERE status = 200
)
WHERE json_type(item) = 'OBJECT'
