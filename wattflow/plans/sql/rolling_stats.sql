SELECT respondent, series, period, value,
  CASE WHEN count(value) OVER w3 = 3 THEN avg(value) OVER w3 END AS value_rolling_mean_3,
  CASE WHEN count(value) OVER w3 = 3 THEN stddev_samp(value) OVER w3 END AS value_rolling_std_3,
  CASE WHEN count(value) OVER w3 = 3 THEN min(value) OVER w3 END AS value_rolling_min_3,
  CASE WHEN count(value) OVER w3 = 3 THEN max(value) OVER w3 END AS value_rolling_max_3,
  CASE WHEN count(value) OVER w6 = 6 THEN avg(value) OVER w6 END AS value_rolling_mean_6,
  CASE WHEN count(value) OVER w6 = 6 THEN stddev_samp(value) OVER w6 END AS value_rolling_std_6,
  CASE WHEN count(value) OVER w6 = 6 THEN min(value) OVER w6 END AS value_rolling_min_6,
  CASE WHEN count(value) OVER w6 = 6 THEN max(value) OVER w6 END AS value_rolling_max_6,
  CASE WHEN count(value) OVER w12 = 12 THEN avg(value) OVER w12 END AS value_rolling_mean_12,
  CASE WHEN count(value) OVER w12 = 12 THEN stddev_samp(value) OVER w12 END AS value_rolling_std_12,
  CASE WHEN count(value) OVER w12 = 12 THEN min(value) OVER w12 END AS value_rolling_min_12,
  CASE WHEN count(value) OVER w12 = 12 THEN max(value) OVER w12 END AS value_rolling_max_12,
  CASE WHEN count(value) OVER w24 = 24 THEN avg(value) OVER w24 END AS value_rolling_mean_24,
  CASE WHEN count(value) OVER w24 = 24 THEN stddev_samp(value) OVER w24 END AS value_rolling_std_24,
  CASE WHEN count(value) OVER w24 = 24 THEN min(value) OVER w24 END AS value_rolling_min_24,
  CASE WHEN count(value) OVER w24 = 24 THEN max(value) OVER w24 END AS value_rolling_max_24,
  CASE WHEN count(value) OVER w48 = 48 THEN avg(value) OVER w48 END AS value_rolling_mean_48,
  CASE WHEN count(value) OVER w48 = 48 THEN stddev_samp(value) OVER w48 END AS value_rolling_std_48,
  CASE WHEN count(value) OVER w48 = 48 THEN min(value) OVER w48 END AS value_rolling_min_48,
  CASE WHEN count(value) OVER w48 = 48 THEN max(value) OVER w48 END AS value_rolling_max_48,
  CASE WHEN count(value) OVER w168 = 168 THEN avg(value) OVER w168 END AS value_rolling_mean_168,
  CASE WHEN count(value) OVER w168 = 168 THEN stddev_samp(value) OVER w168 END AS value_rolling_std_168,
  CASE WHEN count(value) OVER w168 = 168 THEN min(value) OVER w168 END AS value_rolling_min_168,
  CASE WHEN count(value) OVER w168 = 168 THEN max(value) OVER w168 END AS value_rolling_max_168
FROM obs WINDOW
  w3 AS (PARTITION BY respondent, series ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
  w6 AS (PARTITION BY respondent, series ORDER BY period ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
  w12 AS (PARTITION BY respondent, series ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
  w24 AS (PARTITION BY respondent, series ORDER BY period ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
  w48 AS (PARTITION BY respondent, series ORDER BY period ROWS BETWEEN 47 PRECEDING AND CURRENT ROW),
  w168 AS (PARTITION BY respondent, series ORDER BY period ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
