SELECT respondent, series, period, value,
  coalesce(sum(coalesce(value, 0)) OVER (PARTITION BY respondent, period ORDER BY series
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS band_low,
  coalesce(sum(coalesce(value, 0)) OVER (PARTITION BY respondent, period ORDER BY series
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS band_high
FROM obs
