, v AS (
  SELECT respondent, series, period, value,
    row_number() OVER (PARTITION BY respondent, series ORDER BY period) AS position,
    count(*) OVER (PARTITION BY respondent, series) AS n
  FROM obs WHERE value IS NOT NULL),
s AS (SELECT *, position <= floor(n * 0.8) AS is_train FROM v),
l AS (
  SELECT respondent, series, count(*) FILTER (WHERE is_train) AS train_rows,
    count(*) FILTER (WHERE NOT is_train) AS test_rows,
    arg_max(value, position) FILTER (WHERE is_train) AS last_train_value
  FROM s GROUP BY ALL)
SELECT l.respondent, l.series, l.train_rows, l.test_rows, l.last_train_value,
  CASE WHEN l.train_rows > 0 AND l.test_rows > 0 THEN
    sqrt(avg(power(s.value - l.last_train_value, 2)) FILTER (WHERE NOT s.is_train)) END AS rmse
FROM l JOIN s USING (respondent, series)
GROUP BY l.respondent, l.series, l.train_rows, l.test_rows, l.last_train_value
