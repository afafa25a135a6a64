SELECT respondent, period, coalesce(sum(value), 0) AS total_generation, count(*) AS fuels,
  max(fetched_at) AS last_fetched_at
FROM obs GROUP BY respondent, period
