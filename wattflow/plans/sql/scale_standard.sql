, s AS (SELECT avg(value) AS m, stddev_pop(value) AS p FROM obs)
SELECT respondent, series, period, value,
  CASE WHEN value IS NULL THEN NULL WHEN s.p = 0 THEN 0.0 ELSE (value - s.m) / s.p END AS value_scaled
FROM obs, s
