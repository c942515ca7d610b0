WITH {{_validated_comments}},
known AS (
  SELECT DISTINCT unnest(regexp_split_to_array(lower(coalesce(comment_text, '')), '[ \t\n\x0B\f\r]')) AS token FROM valid_comments
),
queue_latest AS (
  SELECT id, max({'received_at': received_at, 'comment_text': comment_text, 'posted_at': posted_at}) AS r
  FROM comment_queue GROUP BY id
),
queue_days AS (SELECT id, CAST(r.posted_at AS DATE) AS day, lower(r.comment_text) AS t FROM queue_latest),
words AS (
  SELECT day, token FROM (SELECT day, unnest(regexp_split_to_array(t, '[ \t\n\x0B\f\r]')) AS token FROM queue_days)
  WHERE token <> ''
),
unseen AS (SELECT * FROM words WHERE token NOT IN (SELECT token FROM known)),
word_counts AS (SELECT day, count(*) AS n_words FROM words GROUP BY day),
unseen_counts AS (SELECT day, count(*) AS n_unseen FROM unseen GROUP BY day),
new_counts AS (SELECT day, count(*) AS n_new FROM (SELECT token, min(day) AS day FROM unseen GROUP BY token) GROUP BY day)
SELECT day, count(*)::BIGINT AS n_comments, coalesce(any_value(n_words), 0)::BIGINT AS n_words,
       coalesce(any_value(n_unseen), 0)::BIGINT AS n_unseen,
       coalesce(any_value(n_unseen), 0) / nullif(any_value(n_words), 0) AS unseen_share,
       coalesce(any_value(n_new), 0)::BIGINT AS n_new_words
FROM queue_days LEFT JOIN word_counts USING (day) LEFT JOIN unseen_counts USING (day) LEFT JOIN new_counts USING (day)
GROUP BY day
