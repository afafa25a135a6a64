, d AS (
  SELECT o.respondent, CAST(o.period AS DATE) AS day, sum(o.value) AS total,
    coalesce(sum(o.value) FILTER (WHERE f.category = 'renewable'), 0) AS renewable
  FROM obs o LEFT JOIN fuel_types f USING (fueltype) GROUP BY ALL)
SELECT *, CASE WHEN total <> 0 THEN renewable / total * 100 END AS renewable_pct FROM d
