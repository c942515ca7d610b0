WITH v AS (
  UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE (patient_id)) AS DOUBLE) FROM heart_checkups)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM v WHERE NOT lower(CAST(v AS VARCHAR)) IN ('nan', '-nan')
GROUP BY column_name
