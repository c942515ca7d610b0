WITH RECURSIVE {{_validated_comments}},
docs AS (SELECT 'talk_comments' AS dataset, id, comment_text AS text FROM valid_comments),
{{_tokenized}}
SELECT id, bucket, count FROM term_counts
