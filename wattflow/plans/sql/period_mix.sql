SELECT respondent, period,
  coalesce(sum(value), 0) AS total_generation,
  arg_min(series, struct_pack(neg := -value, name := series)) FILTER (WHERE value IS NOT NULL) AS dominant_fuel,
  count(*) AS fuels, count(*) > 1 AS multi_fuel
FROM obs GROUP BY respondent, period
