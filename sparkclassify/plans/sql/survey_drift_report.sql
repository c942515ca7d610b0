-- Every value of both files as text or number, with the share of values up to it for numbers.
WITH {{_census_test}},
both_files AS (
  SELECT 'a' AS side, * EXCLUDE (income), trim(replace(income, '.', '')) AS income FROM census_train
  UNION ALL BY NAME
  SELECT 'b' AS side, * EXCLUDE (line_no, income), trim(replace(income, '.', '')) AS income FROM census_test
),
texts AS (
  UNPIVOT (SELECT side, workclass, education, marital_status, occupation, relationship, race, sex, native_country, income
           FROM both_files) ON COLUMNS(* EXCLUDE (side)) INTO NAME column_name VALUE v
),
numbers AS (
  UNPIVOT (SELECT side, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week
           FROM both_files) ON COLUMNS(* EXCLUDE (side)) INTO NAME column_name VALUE v
),
text_counts AS (
  SELECT column_name, trim(v) AS v, count_if(side = 'a') AS a, count_if(side = 'b') AS b
  FROM texts WHERE trim(v) <> '' GROUP BY ALL
),
number_counts AS (
  SELECT column_name, v, count_if(side = 'a') AS a, count_if(side = 'b') AS b FROM numbers GROUP BY ALL
),
running AS (
  SELECT column_name, sum(a) OVER upto AS a, sum(b) OVER upto AS b, sum(a) OVER whole AS n_a, sum(b) OVER whole AS n_b
  FROM number_counts
  WINDOW upto AS (PARTITION BY column_name ORDER BY v), whole AS (PARTITION BY column_name)
),
text_shares AS (
  SELECT *, sum(a) OVER (PARTITION BY column_name) AS n_a, sum(b) OVER (PARTITION BY column_name) AS n_b FROM text_counts
)
SELECT column_name, max(n_a)::BIGINT AS n_train, max(n_b)::BIGINT AS n_test,
       sum(abs(a / nullif(n_a, 0) - b / nullif(n_b, 0))) / 2 AS distance
FROM text_shares GROUP BY column_name
UNION ALL
SELECT column_name, max(n_a)::BIGINT, max(n_b)::BIGINT, max(abs(a / nullif(n_a, 0) - b / nullif(n_b, 0)))
FROM running GROUP BY column_name
