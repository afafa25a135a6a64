-- Shared CTEs: typed readings, usable readings and current observations.
WITH trimmed AS (
  SELECT *,
    regexp_replace(period, '^\s+|\s+$', '', 'g') AS p_t,
    regexp_replace(type_name, '^\s+|\s+$', '', 'g') AS s_t,
    regexp_replace(value, '^\s+|\s+$', '', 'g') AS v_t
  FROM fuel_readings
), typed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(p_t, '\d{4}-\d{2}-\d{2}T\d{2}') THEN try_strptime(p_t, '%Y-%m-%dT%H')
      WHEN regexp_full_match(p_t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(p_t, '%Y-%m-%d %H:%M:%S')
    END AS period_ts,
    NULLIF(s_t, '') AS series,
    CASE WHEN regexp_full_match(v_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_t AS DOUBLE) END AS v
  FROM trimmed
), usable AS (
  SELECT respondent, series, period_ts AS period, v AS value, fueltype, run_id, fetched_at
  FROM typed WHERE period_ts IS NOT NULL AND series IS NOT NULL
), obs AS (
  SELECT respondent, series, period, value, fueltype, run_id, fetched_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY respondent, series, period
      ORDER BY fetched_at DESC, run_id DESC, value DESC NULLS LAST, fueltype DESC) AS rn
    FROM usable) WHERE rn = 1
), cleaned AS (
  SELECT respondent, period_ts AS period, series, v AS value FROM typed
  WHERE period_ts IS NOT NULL AND series IS NOT NULL AND v IS NOT NULL
)
