, pm AS (
  SELECT respondent, period, coalesce(sum(value), 0) AS total_generation,
    arg_min(series, struct_pack(neg := -value, name := series)) FILTER (WHERE value IS NOT NULL) AS dominant_fuel
  FROM obs GROUP BY respondent, period)
SELECT o.respondent, o.series, o.period, o.value, pm.total_generation,
  CASE WHEN pm.total_generation <> 0 THEN o.value / pm.total_generation * 100 END AS fuel_percentage,
  pm.dominant_fuel
FROM obs o JOIN pm USING (respondent, period)
