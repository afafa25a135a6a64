, c AS (
  SELECT value, hour(period) AS hour, isodow(period) - 1 AS day_of_week, day(period) AS day_of_month,
    month(period) AS month, quarter(period) AS quarter, year(period) AS year,
    sin(2 * pi() * hour(period) / 24) AS hour_sin, cos(2 * pi() * hour(period) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(period) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(period) - 1) / 7) AS day_cos,
    sin(2 * pi() * month(period) / 12) AS month_sin, cos(2 * pi() * month(period) / 12) AS month_cos,
    CASE WHEN isodow(period) - 1 >= 4 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour(period) BETWEEN 8 AND 17 THEN 1 ELSE 0 END AS is_business_hour,
    CASE WHEN hour(period) BETWEEN 16 AND 20 THEN 1 ELSE 0 END AS is_peak_hour
  FROM cleaned),
l AS (UNPIVOT (SELECT * REPLACE (CAST(value AS DOUBLE) AS value) FROM c) ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY column_name
