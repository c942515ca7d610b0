WITH {{_census_test}},
census_test_rows AS (SELECT * EXCLUDE (line_no) FROM census_test),
cells AS (
  UNPIVOT (SELECT 'census_train' AS dataset, count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM census_train)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_null
  UNION ALL
  UNPIVOT (SELECT 'census_test' AS dataset, count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM census_test_rows)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_null
  UNION ALL
  UNPIVOT (SELECT 'talk_comments' AS dataset, count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM talk_comments)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_null
  UNION ALL
  UNPIVOT (SELECT 'comment_queue' AS dataset, count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM comment_queue)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_null
  UNION ALL
  UNPIVOT (SELECT 'queue_labels' AS dataset, count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM queue_labels)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_null
)
SELECT dataset, column_name, n_rows::BIGINT AS n_rows, n_null::BIGINT AS n_null FROM cells
