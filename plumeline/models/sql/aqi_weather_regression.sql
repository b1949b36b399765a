-- Per city, the least-squares fit of AQI (y) on temperature (t), humidity (h) and rain (p).
-- The normal equations are solved by Cramer's rule; the m columns are their cofactors.
WITH moments AS (
  SELECT city, count(*) AS pair_count, avg(y) AS my, avg(t) AS mt, avg(h) AS mh, avg(p) AS mp,
    var_pop(t) AS tt, var_pop(h) AS hh, var_pop(p) AS pp, var_pop(y) AS yy,
    covar_pop(t, h) AS th, covar_pop(t, p) AS tp, covar_pop(h, p) AS hp,
    covar_pop(t, y) AS ty, covar_pop(h, y) AS hy, covar_pop(p, y) AS py
  FROM (SELECT *, aqi AS y, temp_c AS t, humidity AS h, precip_mm AS p FROM join_weather)
  WHERE station_id IS NOT NULL AND date IS NOT NULL AND y BETWEEN 0 AND 500
    AND t BETWEEN -90 AND 60 AND h BETWEEN 0 AND 100 AND p BETWEEN 0 AND 2000
  GROUP BY city
  HAVING count(*) >= 30
), slopes AS (
  SELECT *,
    hh * pp - hp * hp AS m11, tp * hp - th * pp AS m12, th * hp - tp * hh AS m13,
    tt * pp - tp * tp AS m22, th * tp - tt * hp AS m23, tt * hh - th * th AS m33,
    tt * m11 + th * m12 + tp * m13 AS determinant,
    CASE WHEN determinant > 1e-10 * tt * hh * pp THEN determinant END AS divisor,
    (m11 * ty + m12 * hy + m13 * py) / divisor AS temp_coef,
    (m12 * ty + m22 * hy + m23 * py) / divisor AS humidity_coef,
    (m13 * ty + m23 * hy + m33 * py) / divisor AS precip_coef
  FROM moments
)
SELECT city, pair_count, my - temp_coef * mt - humidity_coef * mh - precip_coef * mp AS intercept,
  temp_coef, humidity_coef, precip_coef,
  (temp_coef * ty + humidity_coef * hy + precip_coef * py) / nullif(yy, 0) AS r2
FROM slopes
