SELECT respondent, series, period, count(DISTINCT value) AS versions, count(*) AS landings,
  arg_min(value, struct_pack(a := fetched_at, b := run_id, c := value)) AS first_value,
  arg_max(value, struct_pack(a := fetched_at, b := run_id, c := value)) AS last_value,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM usable WHERE value IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT value) >= 2
