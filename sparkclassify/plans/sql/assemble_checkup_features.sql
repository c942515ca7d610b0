WITH {{_complete_checkups}},
one_per_patient AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id) AS rn FROM complete_checkups) WHERE rn = 1
),
cells AS (
  UNPIVOT (SELECT patient_id, male::DOUBLE AS male, age::DOUBLE AS age, education::DOUBLE AS education,
                  currentSmoker::DOUBLE AS currentSmoker, cigsPerDay, BPMeds::DOUBLE AS BPMeds,
                  prevalentStroke::DOUBLE AS prevalentStroke, prevalentHyp::DOUBLE AS prevalentHyp,
                  diabetes::DOUBLE AS diabetes, totChol::DOUBLE AS totChol, sysBP, diaBP, BMI,
                  heartRate::DOUBLE AS heartRate, glucose::DOUBLE AS glucose FROM one_per_patient)
  ON COLUMNS(* EXCLUDE (patient_id)) INTO NAME feature VALUE value
)
SELECT patient_id,
  (list_position(['male', 'age', 'education', 'currentSmoker', 'cigsPerDay', 'BPMeds', 'prevalentStroke',
                  'prevalentHyp', 'diabetes', 'totChol', 'sysBP', 'diaBP', 'BMI', 'heartRate', 'glucose'],
                 feature) - 1)::INTEGER AS slot,
  value
FROM cells WHERE value <> 0
