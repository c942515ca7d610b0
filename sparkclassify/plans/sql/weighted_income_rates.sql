WITH people AS (
  SELECT fnlwgt, trim(replace(income, '.', '')) AS income, trim(workclass) AS workclass, trim(education) AS education,
         trim(marital_status) AS marital_status, trim(occupation) AS occupation, trim(relationship) AS relationship,
         trim(race) AS race, trim(sex) AS sex, trim(native_country) AS native_country
  FROM census_train WHERE income IS NOT NULL
),
cells AS (
  UNPIVOT people ON workclass, education, marital_status, occupation, relationship, race, sex, native_country
  INTO NAME column_name VALUE category
)
SELECT column_name, category, count(*)::BIGINT AS n_rows, sum(fnlwgt)::BIGINT AS population,
       sum(CASE WHEN income = '>50K' THEN fnlwgt ELSE 0 END) / nullif(sum(fnlwgt), 0) AS high_income_share
FROM cells GROUP BY ALL
