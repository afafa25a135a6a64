, v AS (
  SELECT respondent, series, period, value,
    row_number() OVER (PARTITION BY respondent, series ORDER BY period) AS position,
    count(*) OVER (PARTITION BY respondent, series) AS n
  FROM obs WHERE value IS NOT NULL),
s AS (SELECT *, CASE WHEN position <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM v),
f AS (SELECT avg(value) AS m, stddev_pop(value) AS p FROM s WHERE split = 'train')
SELECT respondent, series, period, value, split,
  CASE WHEN f.p = 0 THEN 0.0 ELSE (value - f.m) / f.p END AS value_scaled
FROM s, f
