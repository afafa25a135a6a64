SELECT run_id, min(respondent) AS respondent, count(*) AS rows,
  count(*) FILTER (WHERE period_ts IS NOT NULL AND series IS NOT NULL AND v IS NOT NULL) AS usable_rows,
  count(*) FILTER (WHERE v IS NULL) AS null_values,
  count(*) FILTER (WHERE period_ts IS NULL) AS bad_periods,
  count(DISTINCT (respondent, series, period_ts)) FILTER (WHERE period_ts IS NOT NULL AND series IS NOT NULL) AS distinct_keys
FROM typed GROUP BY run_id
