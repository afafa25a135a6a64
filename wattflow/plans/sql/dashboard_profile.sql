SELECT respondent, hour(period) AS hour, series, avg(value) AS avg_value FROM cleaned GROUP BY ALL
