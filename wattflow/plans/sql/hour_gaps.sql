SELECT respondent, series, prev + INTERVAL 1 HOUR AS gap_start, period - INTERVAL 1 HOUR AS gap_end,
  CAST(date_diff('hour', prev, period) - 1 AS BIGINT) AS hours
FROM (SELECT respondent, series, period,
        lag(period) OVER (PARTITION BY respondent, series ORDER BY period) AS prev FROM obs)
WHERE prev IS NOT NULL AND date_diff('hour', prev, period) > 1
