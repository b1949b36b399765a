-- Each response once, with the elements of its list if it has one.
SELECT *,
  CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
       WHEN json_type(document, '$.results') = 'ARRAY' THEN json_extract(document, '$.results[*]')
  END AS items
FROM (
  SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document
  FROM api_responses
)
