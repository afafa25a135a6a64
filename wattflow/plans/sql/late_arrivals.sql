, k AS (SELECT respondent, series, period, min(fetched_at) AS first_fetched_at FROM usable GROUP BY ALL),
x AS (
  SELECT *, min(first_fetched_at) OVER (PARTITION BY respondent, series ORDER BY period DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_since
  FROM k)
SELECT respondent, series, period, first_fetched_at, known_since,
  epoch_us(first_fetched_at - known_since) / 3600000000.0 AS delay_hours
FROM x WHERE epoch_us(first_fetched_at - known_since) > 24 * 3600000000
