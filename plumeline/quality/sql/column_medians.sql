-- The count and median of each measure.
SELECT 'aqi' AS measure, count(aqi) AS value_count, median(aqi) AS median_value FROM typed_readings
UNION ALL
SELECT 'co2_ppm', count(co2_ppm), median(co2_ppm) FROM typed_readings
UNION ALL
SELECT 'temp_c', count(temp_c), median(temp_c) FROM typed_weather
UNION ALL
SELECT 'humidity', count(humidity), median(humidity) FROM typed_weather
UNION ALL
SELECT 'precip_mm', count(precip_mm), median(precip_mm) FROM typed_weather
UNION ALL
SELECT 'renewable_share', count(renewable_share), median(renewable_share) FROM typed_shares
