WITH {{_census_test}},
train_cells AS (
  UNPIVOT (SELECT trim(workclass) AS workclass, trim(education) AS education, trim(marital_status) AS marital_status,
                  trim(occupation) AS occupation, trim(relationship) AS relationship, trim(race) AS race,
                  trim(sex) AS sex, trim(native_country) AS native_country FROM census_train)
  ON COLUMNS(*) INTO NAME column_name VALUE category
),
test_cells AS (
  UNPIVOT (SELECT workclass, education, marital_status, occupation, relationship, race, sex, native_country
           FROM census_test)
  ON COLUMNS(*) INTO NAME column_name VALUE category
)
SELECT column_name, category, count(*)::BIGINT AS n_test_rows
FROM test_cells t
WHERE NOT EXISTS (SELECT 1 FROM train_cells r WHERE r.column_name = t.column_name AND r.category = t.category)
GROUP BY ALL
