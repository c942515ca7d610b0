-- Tokens of docs(dataset, id, text): lowercase, split at single whitespace characters,
-- trailing separators dropped, '' for an empty or NULL text.
lowered AS (SELECT dataset, id, lower(coalesce(text, '')) AS t FROM docs),
tokenized AS (
  SELECT dataset, id,
    CASE WHEN t = '' THEN ['']
         WHEN regexp_replace(t, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(t, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens
  FROM lowered
),
token_rows AS (SELECT dataset, id, unnest(tokens) AS token FROM tokenized),
bucket_tokens AS (SELECT token FROM token_rows),
{{_token_buckets}},
term_counts AS (
  SELECT dataset, id, bucket, count(*)::DOUBLE AS count
  FROM token_rows JOIN token_buckets USING (token) GROUP BY ALL
)
