, k AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN period END IGNORE NULLS) OVER wp AS t0,
    last_value(value IGNORE NULLS) OVER wp AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN period END IGNORE NULLS) OVER wn AS t1,
    first_value(value IGNORE NULLS) OVER wn AS v1
  FROM obs WINDOW
    wp AS (ORDER BY period, respondent, series ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    wn AS (ORDER BY period, respondent, series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT respondent, series, period, value,
  CASE WHEN value IS NOT NULL THEN value
       WHEN t1 IS NULL OR t1 = t0 THEN v0
       ELSE v0 + (v1 - v0) * epoch_us(period - t0) / epoch_us(t1 - t0) END AS value_interpolated,
  v0 AS value_ffill, v1 AS value_bfill
FROM k
