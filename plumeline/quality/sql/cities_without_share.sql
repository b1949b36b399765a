-- The cities without a usable share, and the first line with another spelling of their name.
SELECT c.city, CASE WHEN k.line_no IS NULL THEN 'not_listed' ELSE 'not_numeric' END AS reason,
  weather_rows,
  (
    SELECT min(s.line_no) FROM renewable_shares AS s
    WHERE s.city <> c.city AND lower(trim(s.city, ' ')) = lower(trim(c.city, ' '))
  ) AS near_line_no
FROM (SELECT coalesce(city, 'Unknown') AS city, count(*) AS weather_rows FROM weather GROUP BY 1) c
LEFT JOIN kept_shares AS k ON k.city = c.city
WHERE k.renewable_share IS NULL
