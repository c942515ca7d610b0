-- Each labeled row with its first matching quarantine reason; exactly one copy of
-- every accepted id is 'valid'.
comment_rows AS (
  SELECT *, row_number() OVER () AS row_id FROM talk_comments
),
comment_checks AS (
  SELECT *,
    CASE
      WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9a-f]{16}') THEN 'bad_id'
      WHEN toxic IS NULL OR severe_toxic IS NULL OR obscene IS NULL OR threat IS NULL OR insult IS NULL
           OR identity_hate IS NULL THEN 'missing_label'
      WHEN toxic NOT IN (0, 1) OR severe_toxic NOT IN (0, 1) OR obscene NOT IN (0, 1) OR threat NOT IN (0, 1)
           OR insult NOT IN (0, 1) OR identity_hate NOT IN (0, 1) THEN 'bad_label'
    END AS row_reason
  FROM comment_rows
),
comment_versions AS (
  SELECT id, count(DISTINCT (comment_text, toxic, severe_toxic, obscene, threat, insult, identity_hate)) AS n_versions
  FROM comment_checks GROUP BY id
),
comment_reasons AS (
  SELECT c.* EXCLUDE (row_reason),
    coalesce(c.row_reason,
      CASE WHEN v.n_versions > 1 THEN 'conflicting_id'
           WHEN row_number() OVER (PARTITION BY c.id ORDER BY c.row_id) > 1 THEN 'repeat'
           ELSE 'valid' END) AS reason
  FROM comment_checks c LEFT JOIN comment_versions v ON c.id = v.id
),
valid_comments AS (
  SELECT id, comment_text, toxic, severe_toxic, obscene, threat, insult, identity_hate
  FROM comment_reasons WHERE reason = 'valid'
)
