-- Well-formed record lines of the holdout: trailing CR removed, comment ('|') and
-- blank lines skipped, exactly 15 ','-separated fields, numeric fields integers.
census_lines_clean AS (
  SELECT line_no, regexp_replace(line, '\r$', '') AS t FROM census_test_lines
),
census_records AS (
  SELECT line_no, string_split(t, ',') AS f FROM census_lines_clean
  WHERE NOT starts_with(t, '|') AND NOT regexp_full_match(t, '[ \t\n\x0B\f\r]*')
),
census_checked AS (
  SELECT line_no, f,
    CASE WHEN len(f) <> 15 THEN 'field_count'
         WHEN list_bool_or([trim(f[i]) <> '' AND (NOT regexp_full_match(trim(f[i]), '[+-]?[0-9]+')
                                                  OR TRY_CAST(trim(f[i]) AS INTEGER) IS NULL)
                            FOR i IN [1, 3, 5, 11, 12, 13]]) THEN 'bad_number'
    END AS reason
  FROM census_records
),
census_test AS (
  SELECT line_no,
    CAST(nullif(trim(f[1]), '') AS INTEGER) AS age, nullif(trim(f[2]), '') AS workclass,
    CAST(nullif(trim(f[3]), '') AS INTEGER) AS fnlwgt, nullif(trim(f[4]), '') AS education,
    CAST(nullif(trim(f[5]), '') AS INTEGER) AS education_num, nullif(trim(f[6]), '') AS marital_status,
    nullif(trim(f[7]), '') AS occupation, nullif(trim(f[8]), '') AS relationship,
    nullif(trim(f[9]), '') AS race, nullif(trim(f[10]), '') AS sex,
    CAST(nullif(trim(f[11]), '') AS INTEGER) AS capital_gain, CAST(nullif(trim(f[12]), '') AS INTEGER) AS capital_loss,
    CAST(nullif(trim(f[13]), '') AS INTEGER) AS hours_per_week, nullif(trim(f[14]), '') AS native_country,
    nullif(trim(f[15]), '') AS income
  FROM census_checked WHERE reason IS NULL
)
