, s AS (SELECT min(value) AS lo, max(value) AS hi FROM obs)
SELECT respondent, series, period, value,
  CASE WHEN value IS NULL THEN NULL WHEN s.hi = s.lo THEN 0.0 ELSE (value - s.lo) / (s.hi - s.lo) END AS value_scaled
FROM obs, s
