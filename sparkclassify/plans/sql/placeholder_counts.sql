WITH {{_census_test}},
both_files AS (
  SELECT 'train' AS dataset, workclass, education, marital_status, occupation, relationship, race, sex,
         native_country, income FROM census_train
  UNION ALL
  SELECT 'test', workclass, education, marital_status, occupation, relationship, race, sex,
         native_country, income FROM census_test
),
cells AS (
  UNPIVOT (SELECT dataset, count(*) AS n_rows, count_if(trim(COLUMNS(* EXCLUDE (dataset))) = '?')
           FROM both_files GROUP BY dataset)
  ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_placeholder
)
SELECT dataset, column_name, n_rows::BIGINT AS n_rows, n_placeholder::BIGINT AS n_placeholder FROM cells
