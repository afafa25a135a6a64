SELECT * FROM (
  SELECT respondent, series, period, value,
    CAST(row_number() OVER (PARTITION BY respondent ORDER BY period DESC, series ASC) AS INTEGER) AS rank
  FROM obs) WHERE rank <= 50000
