-- All records of each successful response as weather rows.
SELECT response_id, CAST(position AS INTEGER) AS position,
  coalesce(nullif(site, ''), nullif(id, '')) AS station_id,
  CASE WHEN coalesce(utc, '') = '' THEN date_from
       WHEN regexp_matches(utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND utc NOT LIKE '0000%'
       THEN TRY_CAST(left(utc, 10) AS DATE) END AS date,
  coalesce(nullif(town, ''), nullif(place, ''), 'Unknown') AS city,
  CASE WHEN regexp_full_match(north, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(north AS DOUBLE)) THEN TRY_CAST(north AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match(east, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(east AS DOUBLE)) THEN TRY_CAST(east AS DOUBLE) END AS lon,
  CASE WHEN regexp_full_match(heat, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(heat AS DOUBLE)) THEN TRY_CAST(heat AS DOUBLE) END AS temp_c,
  CASE WHEN regexp_full_match(damp, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(damp AS DOUBLE)) THEN TRY_CAST(damp AS DOUBLE) END AS humidity,
  CASE WHEN regexp_full_match(rain, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(rain AS DOUBLE)) THEN TRY_CAST(rain AS DOUBLE) END AS precip_mm
FROM (
  SELECT response_id, position, date_from,
    CASE json_type(item, '$.location') WHEN 'VARCHAR' THEN item ->> '$.location' END AS site,
    CASE json_type(item, '$.station_id') WHEN 'VARCHAR' THEN item ->> '$.station_id' END AS id,
    CASE json_type(item, '$.city') WHEN 'VARCHAR' THEN item ->> '$.city' END AS town,
    CASE json_type(item, '$.place') WHEN 'VARCHAR' THEN item ->> '$.place' END AS place,
    CASE json_type(item, '$.date.utc') WHEN 'VARCHAR' THEN item ->> '$.date.utc' END AS utc,
    item ->> '$.coordinates.latitude' AS north,
    item ->> '$.coordinates.longitude' AS east,
    item ->> '$.temperature' AS heat,
    item ->> '$.humidity' AS damp,
    item ->> '$.precipitation' AS rain
  FROM response_objects
)
