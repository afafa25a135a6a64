, span AS (SELECT respondent, date_trunc('hour', min(period) + INTERVAL '1 hour' - INTERVAL '1 microsecond') AS lo, date_trunc('hour', max(period)) AS hi FROM obs GROUP BY respondent),
s AS (SELECT DISTINCT respondent, series FROM obs),
grid AS (
  SELECT s.respondent, s.series, unnest(generate_series(span.lo, span.hi, INTERVAL 1 HOUR)) AS period
  FROM s JOIN span USING (respondent))
SELECT g.respondent, g.series, g.period, o.value, o.respondent IS NOT NULL AS observed
FROM grid g LEFT JOIN obs o USING (respondent, series, period)
