SELECT period, respondent, respondent_name, fueltype, type_name, value, value_units, run_id, fetched_at,
  count(*) AS copies
FROM fuel_readings GROUP BY ALL HAVING count(*) >= 2
