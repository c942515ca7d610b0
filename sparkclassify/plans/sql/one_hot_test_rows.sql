WITH {{_census_prepared}},
test_cells AS (
  UNPIVOT (SELECT line_no, workclass, education, marital_status, occupation, relationship, race, sex, native_country
           FROM census_test_prepared)
  ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE category
)
SELECT t.line_no, t.column_name, t.category,
       coalesce(d.category_index, w.width)::INTEGER AS category_index,
       d.category_index AS slot, w.width::INTEGER AS width
FROM test_cells t JOIN census_widths w USING (column_name)
LEFT JOIN census_dictionary d ON d.column_name = t.column_name AND d.category = t.category
