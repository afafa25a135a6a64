, d AS (
  SELECT respondent, CAST(period AS DATE) AS day, series,
    coalesce(sum(value), 0) AS generation, count(value) AS hours_reported
  FROM obs GROUP BY ALL)
SELECT *, CASE WHEN sum(generation) OVER (PARTITION BY respondent, day) <> 0
  THEN generation / sum(generation) OVER (PARTITION BY respondent, day) * 100 END AS share_pct
FROM d
