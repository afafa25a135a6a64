, x AS (
  SELECT *, row_number() OVER (PARTITION BY respondent, series ORDER BY period) AS rn,
    count(value) OVER (PARTITION BY respondent, series ORDER BY period ROWS UNBOUNDED PRECEDING) AS seen
  FROM obs),
n AS (
  SELECT *, rn - row_number() OVER (PARTITION BY respondent, series ORDER BY period) AS grp
  FROM x WHERE value IS NULL)
SELECT respondent, series, min(period) AS first_period, max(period) AS last_period,
  count(*) AS rows, max(seen) = 0 AS leading
FROM n GROUP BY respondent, series, grp
