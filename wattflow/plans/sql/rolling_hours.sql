SELECT respondent, series, period, value,
  avg(value) OVER w24 AS value_mean_24h, count(value) OVER w24 AS value_count_24h,
  avg(value) OVER w168 AS value_mean_168h, count(value) OVER w168 AS value_count_168h
FROM obs WINDOW
  w24 AS (PARTITION BY respondent, series ORDER BY period RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW),
  w168 AS (PARTITION BY respondent, series ORDER BY period RANGE BETWEEN INTERVAL 604799999999 MICROSECONDS PRECEDING AND CURRENT ROW)
