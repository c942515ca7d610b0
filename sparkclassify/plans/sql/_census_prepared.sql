-- Train and test rows as the models use them: strings trimmed, every period
-- removed from income, rows with a NULL in any of the 15 fields left out.
{{_census_test}},
census_train_prepared AS (
  SELECT age, trim(workclass) AS workclass, fnlwgt, trim(education) AS education, education_num,
         trim(marital_status) AS marital_status, trim(occupation) AS occupation,
         trim(relationship) AS relationship, trim(race) AS race, trim(sex) AS sex,
         capital_gain, capital_loss, hours_per_week, trim(native_country) AS native_country,
         trim(replace(income, '.', '')) AS income
  FROM census_train
  WHERE age IS NOT NULL AND workclass IS NOT NULL AND fnlwgt IS NOT NULL AND education IS NOT NULL
    AND education_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL
    AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL AND capital_gain IS NOT NULL
    AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL AND native_country IS NOT NULL
    AND income IS NOT NULL
),
census_test_prepared AS (
  SELECT * REPLACE (trim(replace(income, '.', '')) AS income) FROM census_test
  WHERE age IS NOT NULL AND workclass IS NOT NULL AND fnlwgt IS NOT NULL AND education IS NOT NULL
    AND education_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL
    AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL AND capital_gain IS NOT NULL
    AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL AND native_country IS NOT NULL
    AND income IS NOT NULL
),
census_train_cells AS (
  UNPIVOT (SELECT workclass, education, marital_status, occupation, relationship, race, sex, native_country
           FROM census_train_prepared)
  ON COLUMNS(*) INTO NAME column_name VALUE category
),
census_dictionary AS (
  SELECT column_name, category, n_train,
    (row_number() OVER (PARTITION BY column_name ORDER BY n_train DESC, category) - 1)::INTEGER AS category_index,
    (count(*) OVER (PARTITION BY column_name))::INTEGER AS n_categories
  FROM (SELECT column_name, category, count(*)::BIGINT AS n_train FROM census_train_cells GROUP BY ALL)
),
census_widths AS (
  SELECT column_name, any_value(n_categories) AS width,
    CASE column_name WHEN 'workclass' THEN 1 WHEN 'education' THEN 2 WHEN 'marital_status' THEN 3
      WHEN 'occupation' THEN 4 WHEN 'relationship' THEN 5 WHEN 'race' THEN 6 WHEN 'sex' THEN 7
      WHEN 'native_country' THEN 8 END AS block
  FROM census_dictionary GROUP BY column_name
),
census_offsets AS (
  SELECT column_name, width, (coalesce(sum(width) OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::INTEGER AS offset_
  FROM census_widths
)
