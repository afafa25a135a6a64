SELECT 'value' AS column_name, 'standard' AS method, avg(value) AS center, stddev_pop(value) AS scale, count(value) AS n FROM obs
UNION ALL
SELECT 'value', 'minmax', min(value), max(value) - min(value), count(value) FROM obs
