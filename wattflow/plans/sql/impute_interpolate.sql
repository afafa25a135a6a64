, k AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN period END IGNORE NULLS) OVER wp AS t0,
    last_value(value IGNORE NULLS) OVER wp AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN period END IGNORE NULLS) OVER wn AS t1,
    first_value(value IGNORE NULLS) OVER wn AS v1
  FROM obs WINDOW
    wp AS (PARTITION BY respondent, series ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    wn AS (PARTITION BY respondent, series ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT respondent, series, period,
  CASE WHEN value IS NOT NULL THEN value
       WHEN v0 IS NULL THEN NULL
       WHEN v1 IS NULL THEN v0
       ELSE v0 + (v1 - v0) * epoch_us(period - t0) / epoch_us(t1 - t0) END AS value,
  value IS NULL AND v0 IS NOT NULL AS filled
FROM k
