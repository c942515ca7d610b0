WITH counts AS (
  SELECT 'talk_comments' AS dataset, count(*) AS n_rows FROM talk_comments
  UNION ALL SELECT 'comment_queue', count(*) FROM comment_queue
  UNION ALL SELECT 'queue_labels', count(*) FROM queue_labels
  UNION ALL SELECT 'heart_checkups', count(*) FROM heart_checkups
  UNION ALL SELECT 'census_train', count(*) FROM census_train
  UNION ALL SELECT 'census_test_lines', count(*) FROM census_test_lines
)
SELECT dataset, n_rows::BIGINT AS n_rows,
       (SELECT count(*) FROM information_schema.columns c WHERE c.table_name = counts.dataset)::INTEGER AS n_cols
FROM counts
