, g AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY respondent, series ORDER BY period
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM obs)
SELECT respondent, series, period, value,
  CASE WHEN lag(g, 1) OVER w <> 0 THEN g / lag(g, 1) OVER w - 1 END AS value_pct_change_1,
  CASE WHEN lag(g, 24) OVER w <> 0 THEN g / lag(g, 24) OVER w - 1 END AS value_pct_change_24
FROM g WINDOW w AS (PARTITION BY respondent, series ORDER BY period)
