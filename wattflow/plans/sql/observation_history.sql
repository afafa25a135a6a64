, fetched AS (
  SELECT respondent, series, period, fetched_at, value FROM usable
  QUALIFY row_number() OVER (PARTITION BY respondent, series, period, fetched_at ORDER BY run_id DESC, value DESC NULLS LAST) = 1
), marked AS (
  SELECT *, lag(value) OVER w AS before, row_number() OVER w AS n FROM fetched
  WINDOW w AS (PARTITION BY respondent, series, period ORDER BY fetched_at)
)
SELECT respondent, series, period, fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY respondent, series, period ORDER BY fetched_at) AS valid_to, value
FROM marked WHERE n = 1 OR value IS DISTINCT FROM before
