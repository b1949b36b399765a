-- How the last attempt of each request ended.
SELECT request_id, count(*) OVER (PARTITION BY request_id) AS attempts, status AS final_status,
  CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_error'
       WHEN document IS NULL THEN 'not_json' WHEN items IS NULL THEN 'unexpected_shape'
       WHEN len(items) = 0 THEN 'empty' WHEN len(items) > 5000 THEN 'over_cap'
       ELSE 'ok' END AS outcome,
  CASE WHEN status = 200 THEN CAST(len(items) AS INTEGER) END AS elements
FROM response_lists
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) = 1
