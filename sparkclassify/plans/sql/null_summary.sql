WITH {{_null_cells}},
counts AS (
  SELECT 'talk_comments' AS dataset, count(*) AS n_rows FROM talk_comments
  UNION ALL SELECT 'comment_queue', count(*) FROM comment_queue
  UNION ALL SELECT 'queue_labels', count(*) FROM queue_labels
  UNION ALL SELECT 'heart_checkups', count(*) FROM heart_checkups
  UNION ALL SELECT 'census_train', count(*) FROM census_train
  UNION ALL SELECT 'census_test_lines', count(*) FROM census_test_lines
)
SELECT dataset, sum(n_null)::BIGINT AS total_nulls, any_value(n_rows)::BIGINT AS n_rows,
       CASE WHEN any_value(n_rows) > 0 THEN sum(n_null) / any_value(n_rows) END AS null_ratio
FROM null_profile JOIN counts USING (dataset) GROUP BY dataset
