WITH cells AS (
  UNPIVOT (SELECT toxic, severe_toxic, obscene, threat, insult, identity_hate FROM queue_labels)
  ON COLUMNS(*) INTO NAME label VALUE v
)
SELECT label, count(*)::BIGINT AS n_rows, count_if(v IN (0, 1))::BIGINT AS n_rated,
       count_if(v = -1)::BIGINT AS n_unrated, count_if(v NOT IN (-1, 0, 1))::BIGINT AS n_other,
       (SELECT count(DISTINCT id) FROM comment_queue WHERE id NOT IN (SELECT id FROM queue_labels))::BIGINT
         AS n_unlabeled_ids,
       (SELECT count(DISTINCT id) FROM queue_labels WHERE id NOT IN (SELECT id FROM comment_queue))::BIGINT
         AS n_orphan_labels
FROM cells GROUP BY label
