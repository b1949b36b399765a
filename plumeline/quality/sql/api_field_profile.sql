-- The records per top-level key and JSON type.
SELECT field,
  CASE WHEN kind = 'VARCHAR' THEN 'string'
       WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
       ELSE 'number' END AS json_type,
  count(*) AS records,
  CAST(min(fetched_at) AS DATE) AS first_seen, CAST(max(fetched_at) AS DATE) AS last_seen
FROM (
  SELECT fetched_at, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind
  FROM response_objects
)
GROUP BY 1, 2
