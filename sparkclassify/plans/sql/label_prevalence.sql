WITH {{_validated_comments}},
valid_cells AS (
  UNPIVOT (SELECT toxic, severe_toxic, obscene, threat, insult, identity_hate FROM valid_comments)
  ON COLUMNS(*) INTO NAME label VALUE v
),
queue_cells AS (
  UNPIVOT (SELECT toxic, severe_toxic, obscene, threat, insult, identity_hate FROM queue_labels)
  ON COLUMNS(*) INTO NAME label VALUE v
),
both_sets AS (
  SELECT 'talk_comments' AS dataset, label, v FROM valid_cells
  UNION ALL SELECT 'queue_labels', label, v FROM queue_cells WHERE v <> -1
)
SELECT dataset, label, count(*)::BIGINT AS n_rows, count_if(v = 1)::BIGINT AS n_positive,
       count_if(v = 1) / count(*) AS positive_share
FROM both_sets GROUP BY ALL
