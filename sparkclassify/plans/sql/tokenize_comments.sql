WITH {{_validated_comments}},
lowered AS (SELECT id, lower(coalesce(comment_text, '')) AS t FROM valid_comments)
SELECT id,
  CASE WHEN t = '' THEN ['']
       WHEN regexp_replace(t, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(t, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens
FROM lowered
