-- What the outputs of one undisturbed run hold per city.
SELECT city, count(*) AS dataset_rows,
  (SELECT count(*) FROM daily_city AS d WHERE d.city = e.city) AS daily_rows,
  (SELECT sum(days_in_bucket)::BIGINT FROM aqi_categories AS c WHERE c.city = e.city)
    AS bucket_days,
  (SELECT a.clean_energy_alignment FROM alignment AS a WHERE a.city = e.city)
    AS clean_energy_alignment
FROM enriched AS e
GROUP BY city
