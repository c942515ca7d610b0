SELECT *, row_number() OVER (ORDER BY id, comment_text NULLS FIRST, toxic NULLS FIRST, severe_toxic NULLS FIRST,
                                      obscene NULLS FIRST, threat NULLS FIRST, insult NULLS FIRST,
                                      identity_hate NULLS FIRST)::INTEGER AS rank
FROM talk_comments
ORDER BY rank LIMIT 20
