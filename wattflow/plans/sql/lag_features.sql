SELECT respondent, series, period, value,
  lag(value, 1) OVER w AS value_lag_1, lag(value, 2) OVER w AS value_lag_2, lag(value, 3) OVER w AS value_lag_3,
  lag(value, 6) OVER w AS value_lag_6, lag(value, 12) OVER w AS value_lag_12, lag(value, 24) OVER w AS value_lag_24,
  lag(value, 48) OVER w AS value_lag_48, lag(value, 168) OVER w AS value_lag_168
FROM obs WINDOW w AS (PARTITION BY respondent, series ORDER BY period)
