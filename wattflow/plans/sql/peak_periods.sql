, pm AS (
  SELECT respondent, period, coalesce(sum(value), 0) AS total_generation,
    arg_min(series, struct_pack(neg := -value, name := series)) FILTER (WHERE value IS NOT NULL) AS dominant_fuel
  FROM obs GROUP BY respondent, period)
SELECT * FROM (
  SELECT respondent,
    CAST(row_number() OVER (PARTITION BY respondent ORDER BY total_generation DESC, period ASC) AS INTEGER) AS rank,
    period, total_generation, dominant_fuel
  FROM pm) WHERE rank <= 10
