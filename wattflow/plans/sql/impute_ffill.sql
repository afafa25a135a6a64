SELECT respondent, series, period,
  last_value(value IGNORE NULLS) OVER (PARTITION BY respondent, series ORDER BY period
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM obs
