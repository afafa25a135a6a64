SELECT respondent, series, min(period) AS first_period, max(period) AS last_period,
  count(*) AS observations, count(*) FILTER (WHERE value IS NULL) AS null_values,
  CAST(date_diff('hour', date_trunc('hour', min(period) + INTERVAL '1 hour' - INTERVAL '1 microsecond'), date_trunc('hour', max(period))) + 1 - count(DISTINCT period) FILTER (WHERE period = date_trunc('hour', period)) AS BIGINT) AS missing_hours
FROM obs GROUP BY respondent, series
