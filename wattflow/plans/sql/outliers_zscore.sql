, s AS (SELECT avg(value) AS m, stddev_samp(value) AS sd, count(value) AS n FROM obs)
SELECT respondent, series, period, value,
  coalesce(CASE WHEN s.n >= 2 AND s.sd <> 0 THEN abs((value - s.m) / s.sd) > 3 END, false) AS is_outlier
FROM obs, s
