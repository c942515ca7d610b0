WITH RECURSIVE {{_validated_comments}},
queue_latest AS (
  SELECT id, max({'received_at': received_at, 'comment_text': comment_text, 'posted_at': posted_at}) AS r
  FROM comment_queue GROUP BY id
),
docs AS (
  SELECT 'talk_comments' AS dataset, id, comment_text AS text FROM valid_comments
  UNION ALL SELECT 'comment_queue', id, r.comment_text FROM queue_latest
),
{{_tokenized}},
{{_idf}}
SELECT dataset, id, bucket, value FROM (
  SELECT c.dataset, c.id, c.bucket,
         c.count * coalesce(i.idf, ln((SELECT n FROM n_docs) + 1)) AS value
  FROM term_counts c LEFT JOIN idf i USING (bucket))
WHERE value <> 0
