-- Every line of the share file with its share as a number.
SELECT line_no, city,
  CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS renewable_share
FROM (SELECT line_no, city, renewable_share AS text FROM renewable_shares)
