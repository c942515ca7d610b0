SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY patient_id)::BIGINT AS n_copies,
         row_number() OVER (PARTITION BY patient_id) AS rn
  FROM heart_checkups)
WHERE rn = 1
