, r AS (
  SELECT *, rank() OVER (ORDER BY value) AS rk,
    count(*) OVER (PARTITION BY value) AS ties, count(value) OVER () AS n
  FROM obs)
SELECT respondent, series, period, value,
  CASE WHEN value IS NOT NULL THEN (rk + (ties - 1) / 2.0) / n END AS value_percentile
FROM r
