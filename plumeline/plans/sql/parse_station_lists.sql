-- The trimmed, non-empty names of each station list.
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY place) AS INTEGER) AS position,
  name AS station_id, name IN (SELECT station_id FROM stations) AS registered
FROM (
  SELECT *, regexp_replace(item, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name
  FROM (
    SELECT run_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT run_id, string_split(station_list, ',') AS items FROM run_requests)
  )
)
WHERE name <> ''
