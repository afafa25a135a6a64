SELECT respondent, series, CAST(period AS DATE) AS day, count(*) AS hours_observed,
  count(value) AS hours_with_value, count(value) / 24.0 AS completeness
FROM obs GROUP BY ALL
