-- NaN becomes NULL by its text form, as not every NaN bit pattern is recognized by isnan.
WITH patients AS (
  SELECT DISTINCT ON (patient_id) * EXCLUDE (patient_id) FROM heart_checkups
),
filled AS (
  SELECT row_number() OVER () AS k,
         CASE WHEN lower(CAST(COLUMNS(*) AS VARCHAR)) NOT IN ('nan', '-nan') THEN CAST(COLUMNS(*) AS DOUBLE) END
  FROM patients
),
cells AS (
  SELECT * FROM filled UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (k))))
),
marked AS (SELECT *, bool_or(v IS NULL) OVER (PARTITION BY k) AS dropped FROM cells),
stats AS (
  SELECT column_name, count(v) FILTER (NOT dropped) AS n_kept, count(v) FILTER (dropped) AS n_dropped,
         avg(v) FILTER (NOT dropped) AS mean_kept, avg(v) FILTER (dropped) AS mean_dropped,
         sqrt((var_samp(v) FILTER (NOT dropped) + var_samp(v) FILTER (dropped)) / 2) AS deviation
  FROM marked GROUP BY column_name
)
SELECT column_name, n_kept::BIGINT AS n_kept, n_dropped::BIGINT AS n_dropped, mean_kept, mean_dropped,
       CASE WHEN n_kept > 1 AND n_dropped > 1 AND deviation > 0 THEN (mean_dropped - mean_kept) / deviation END AS std_difference
FROM stats
