-- Per city, the station-days whose values are filled.
SELECT city, count(*) AS station_days, count(*) - count(weather_id) AS no_weather,
  count(*) - count(temp_c) AS filled_temp_c,
  count(*) - count(humidity) AS filled_humidity,
  count(*) - count(precip_mm) AS filled_precip_mm,
  count(renewable_share) = 0 AS share_filled
FROM join_weather
LEFT JOIN kept_shares USING (city)
GROUP BY city
