SELECT respondent, series, period, coalesce(value, (SELECT avg(value) FROM obs)) AS value FROM obs
