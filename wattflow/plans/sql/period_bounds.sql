SELECT respondent, CAST(min(period) AS DATE) AS first_date, CAST(max(period) AS DATE) AS last_date
FROM obs GROUP BY respondent
