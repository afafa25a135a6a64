, checked AS (
  SELECT t.period, t.respondent, t.respondent_name, t.fueltype, t.type_name, t.value, t.value_units, t.run_id, t.fetched_at,
    CASE
      WHEN t.period_ts IS NULL THEN 'bad_period'
      WHEN t.series IS NULL THEN 'missing_series'
      WHEN r.respondent IS NULL THEN 'unknown_respondent'
      WHEN f.fueltype IS NULL OR t.s_t <> f.type_name THEN 'unknown_fuel'
      WHEN t.value IS NOT NULL AND lower(t.v_t) NOT IN ('', 'na', 'n/a', 'null', 'none', 'nan')
        AND NOT regexp_full_match(t.v_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'bad_value'
    END AS reason
  FROM typed t
  LEFT JOIN respondents r ON t.respondent = r.respondent
  LEFT JOIN fuel_types f ON t.fueltype = f.fueltype)
SELECT * FROM checked WHERE reason IS NOT NULL
