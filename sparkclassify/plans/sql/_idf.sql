-- IDF weights from the valid labeled comments: ln((N + 1) / (doc_freq + 1)).
n_docs AS (SELECT count(*)::DOUBLE AS n FROM valid_comments),
idf AS (
  SELECT bucket, count(*)::BIGINT AS doc_freq,
         ln(((SELECT n FROM n_docs) + 1) / (count(*) + 1)) AS idf
  FROM term_counts WHERE dataset = 'talk_comments' GROUP BY bucket
)
