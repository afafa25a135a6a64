SELECT respondent, series, period, value,
  value - lag(value, 1) OVER w AS value_diff_1, value - lag(value, 24) OVER w AS value_diff_24,
  value - lag(value, 168) OVER w AS value_diff_168
FROM obs WINDOW w AS (PARTITION BY respondent, series ORDER BY period)
