-- Likelihood ratio of word and label over comments, counted from the four groups they form.
WITH {{_validated_comments}},
lowered AS (
  SELECT *, lower(coalesce(comment_text, '')) AS t FROM valid_comments
),
words AS (
  SELECT id, unnest(list_distinct(regexp_split_to_array(t, '[ \t\n\x0B\f\r]'))) AS token FROM lowered
),
cells AS (
  UNPIVOT (SELECT id, toxic, severe_toxic, obscene, threat, insult, identity_hate FROM valid_comments)
  ON COLUMNS(* EXCLUDE (id)) INTO NAME label VALUE y
),
totals AS (SELECT label, count_if(y = 1) AS p, count_if(y = 0) AS q FROM cells GROUP BY label),
counts AS (
  SELECT label, token, count_if(y = 1) AS n_positive, count_if(y = 0) AS n_negative
  FROM words JOIN cells USING (id) WHERE token <> '' GROUP BY ALL
),
grouped AS (
  SELECT c.*, unnest([
    {'o': n_positive, 'e': p * (n_positive + n_negative) / (p + q)},
    {'o': n_negative, 'e': q * (n_positive + n_negative) / (p + q)},
    {'o': p - n_positive, 'e': p * (p + q - n_positive - n_negative) / (p + q)},
    {'o': q - n_negative, 'e': q * (p + q - n_positive - n_negative) / (p + q)}]) AS g
  FROM counts c JOIN totals USING (label) WHERE p > 0 AND q > 0 AND n_positive * q > n_negative * p
),
scored AS (
  SELECT label, token, n_positive, n_negative, 2 * sum(CASE WHEN g.o > 0 THEN g.o * ln(g.o / g.e) ELSE 0 END) AS score
  FROM grouped GROUP BY ALL
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(score, 9) DESC, token)::INTEGER AS rank,
       token, n_positive::BIGINT AS n_positive, n_negative::BIGINT AS n_negative, score
FROM scored QUALIFY rank <= 20
