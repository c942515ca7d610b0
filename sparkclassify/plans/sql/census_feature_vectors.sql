WITH {{_census_prepared}},
test_cells AS (
  UNPIVOT (SELECT line_no, workclass, education, marital_status, occupation, relationship, race, sex, native_country
           FROM census_test_prepared)
  ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE category
),
n_onehot AS (SELECT sum(width)::INTEGER AS n FROM census_widths),
numbers AS (
  UNPIVOT (SELECT line_no, age::DOUBLE AS age, fnlwgt::DOUBLE AS fnlwgt, education_num::DOUBLE AS education_num,
                  capital_gain::DOUBLE AS capital_gain, capital_loss::DOUBLE AS capital_loss,
                  hours_per_week::DOUBLE AS hours_per_week FROM census_test_prepared)
  ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE value
)
SELECT t.line_no, (o.offset_ + d.category_index)::INTEGER AS slot, 1.0::DOUBLE AS value
FROM test_cells t JOIN census_dictionary d USING (column_name, category) JOIN census_offsets o USING (column_name)
UNION ALL
SELECT line_no, ((SELECT n FROM n_onehot) + CASE column_name WHEN 'age' THEN 0 WHEN 'fnlwgt' THEN 1
         WHEN 'education_num' THEN 2 WHEN 'capital_gain' THEN 3 WHEN 'capital_loss' THEN 4 ELSE 5 END)::INTEGER AS slot,
       value
FROM numbers WHERE value <> 0
