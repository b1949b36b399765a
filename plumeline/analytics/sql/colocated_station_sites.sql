-- For each station, the first and the number of all stations that links of 50 m reach.
WITH RECURSIVE reach (station_id, reached_id) AS (
  SELECT station_id, station_id FROM stations
  UNION
  SELECT reach.station_id, other_id
  FROM reach
  JOIN station_distances AS link ON link.station_id = reached_id AND metres <= 50
)
SELECT station_id, min(reached_id) AS site_id, count(*) AS site_size FROM reach GROUP BY station_id
