-- Every share line with what is wrong with it.
SELECT s.*,
  list_filter([
    CASE WHEN coalesce(trim(s.city, ' '), '') = '' THEN 'no_city' END,
    CASE WHEN s.renewable_share IS NULL THEN 'no_share' END,
    CASE WHEN s.renewable_share NOT BETWEEN 0 AND 1 THEN 'range' END,
    CASE WHEN s.line_no > k.line_no THEN 'repeated' END,
    CASE WHEN s.line_no > k.line_no
          AND s.renewable_share IS DISTINCT FROM k.renewable_share THEN 'conflict' END
  ], lambda rule: rule IS NOT NULL) AS violations
FROM typed_shares AS s
LEFT JOIN kept_shares AS k ON s.city = k.city
