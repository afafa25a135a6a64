SELECT respondent, series, period,
  first_value(value IGNORE NULLS) OVER (PARTITION BY respondent, series ORDER BY period
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS value
FROM obs
