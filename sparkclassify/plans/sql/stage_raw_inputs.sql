SELECT dataset, n_rows::BIGINT AS n_rows, n_columns::INTEGER AS n_columns FROM (
  SELECT 'talk_comments' AS dataset, (SELECT count(*) FROM talk_comments) AS n_rows, 8 AS n_columns
  UNION ALL SELECT 'comment_queue', (SELECT count(*) FROM comment_queue), 4
  UNION ALL SELECT 'queue_labels', (SELECT count(*) FROM queue_labels), 7
  UNION ALL SELECT 'heart_checkups', (SELECT count(*) FROM heart_checkups), 17
  UNION ALL SELECT 'census_train', (SELECT count(*) FROM census_train), 15
  UNION ALL SELECT 'census_test_lines', (SELECT count(*) FROM census_test_lines), 2)
