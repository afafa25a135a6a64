SELECT r.region, o.period, f.category, coalesce(sum(o.value), 0) AS generation,
  count(DISTINCT o.respondent) AS respondents
FROM obs o LEFT JOIN respondents r USING (respondent) LEFT JOIN fuel_types f USING (fueltype)
GROUP BY ALL
