WITH {{_validated_comments}}
SELECT id, cap_rank FROM (
  SELECT id, row_number() OVER (ORDER BY md5('20250510:' || id), id)::INTEGER AS cap_rank FROM valid_comments)
WHERE cap_rank <= 5000
