SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN education IS NULL THEN 'education' END,
      CASE WHEN cigsPerDay IS NULL OR lower(CAST(cigsPerDay AS VARCHAR)) IN ('nan', '-nan') THEN 'cigsPerDay' END,
      CASE WHEN BPMeds IS NULL THEN 'BPMeds' END,
      CASE WHEN totChol IS NULL THEN 'totChol' END,
      CASE WHEN BMI IS NULL OR lower(CAST(BMI AS VARCHAR)) IN ('nan', '-nan') THEN 'BMI' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM heart_checkups)
WHERE len(missing_columns) > 0
