, v AS (
  SELECT respondent, series, period, value,
    row_number() OVER (PARTITION BY respondent, series ORDER BY period) AS position,
    count(*) OVER (PARTITION BY respondent, series) AS n
  FROM obs WHERE value IS NOT NULL)
SELECT respondent, series, period, value, position,
  CASE WHEN position <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM v
