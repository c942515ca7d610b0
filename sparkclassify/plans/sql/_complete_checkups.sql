-- NaN is tested on its text form: some NaN bit patterns are not recognized by isnan.
complete_checkups AS (
  SELECT * FROM heart_checkups
  WHERE patient_id IS NOT NULL AND male IS NOT NULL AND age IS NOT NULL AND education IS NOT NULL
    AND currentSmoker IS NOT NULL AND cigsPerDay IS NOT NULL AND NOT lower(CAST(cigsPerDay AS VARCHAR)) IN ('nan', '-nan') AND BPMeds IS NOT NULL
    AND prevalentStroke IS NOT NULL AND prevalentHyp IS NOT NULL AND diabetes IS NOT NULL AND totChol IS NOT NULL
    AND sysBP IS NOT NULL AND NOT lower(CAST(sysBP AS VARCHAR)) IN ('nan', '-nan') AND diaBP IS NOT NULL AND NOT lower(CAST(diaBP AS VARCHAR)) IN ('nan', '-nan')
    AND BMI IS NOT NULL AND NOT lower(CAST(BMI AS VARCHAR)) IN ('nan', '-nan') AND heartRate IS NOT NULL AND glucose IS NOT NULL
    AND TenYearCHD IS NOT NULL
)
