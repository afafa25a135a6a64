SELECT respondent, series, period, value, fueltype, run_id, fetched_at FROM obs
