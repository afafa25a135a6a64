SELECT respondent, series, period, value,
  lag(value, 1) OVER w AS value_lag_1, lag(value, 24) OVER w AS value_lag_24,
  value - lag(value, 1) OVER w AS value_diff_1
FROM obs WINDOW w AS (PARTITION BY respondent ORDER BY period, series)
