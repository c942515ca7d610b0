-- NULL count of every column of every input table, with position and Spark type name.
null_cells AS (
  UNPIVOT (SELECT 'talk_comments' AS dataset, count(*) - count(COLUMNS(*)) FROM talk_comments)
    ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE n_null
  UNION ALL
  UNPIVOT (SELECT 'comment_queue' AS dataset, count(*) - count(COLUMNS(*)) FROM comment_queue)
    ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE n_null
  UNION ALL
  UNPIVOT (SELECT 'queue_labels' AS dataset, count(*) - count(COLUMNS(*)) FROM queue_labels)
    ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE n_null
  UNION ALL
  UNPIVOT (SELECT 'heart_checkups' AS dataset, count(*) - count(COLUMNS(*)) FROM heart_checkups)
    ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE n_null
  UNION ALL
  UNPIVOT (SELECT 'census_train' AS dataset, count(*) - count(COLUMNS(*)) FROM census_train)
    ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE n_null
  UNION ALL
  UNPIVOT (SELECT 'census_test_lines' AS dataset, count(*) - count(COLUMNS(*)) FROM census_test_lines)
    ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE n_null
),
null_profile AS (
  SELECT n.dataset, c.ordinal_position::INTEGER AS position, n.column_name,
         CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
              WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(c.data_type) END AS data_type,
         n.n_null::BIGINT AS n_null
  FROM null_cells n JOIN information_schema.columns c
    ON c.table_name = n.dataset AND c.column_name = n.column_name
)
