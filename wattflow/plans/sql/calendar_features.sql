SELECT respondent, series, period, value,
  hour(period) AS hour, isodow(period) - 1 AS day_of_week, day(period) AS day_of_month,
  month(period) AS month, quarter(period) AS quarter, year(period) AS year,
  sin(2 * pi() * hour(period) / 24) AS hour_sin, cos(2 * pi() * hour(period) / 24) AS hour_cos,
  sin(2 * pi() * (isodow(period) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(period) - 1) / 7) AS day_cos,
  sin(2 * pi() * month(period) / 12) AS month_sin, cos(2 * pi() * month(period) / 12) AS month_cos,
  CASE WHEN isodow(period) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour(period) BETWEEN 8 AND 17 THEN 1 ELSE 0 END AS is_business_hour,
  CASE WHEN hour(period) BETWEEN 16 AND 20 THEN 1 ELSE 0 END AS is_peak_hour,
  CASE WHEN month(period) IN (12, 1, 2) THEN 'winter' WHEN month(period) IN (3, 4, 5) THEN 'spring'
       WHEN month(period) IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season
FROM obs
