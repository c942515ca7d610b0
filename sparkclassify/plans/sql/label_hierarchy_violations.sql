SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN severe_toxic = 1 THEN 'severe_toxic' END,
      CASE WHEN obscene = 1 THEN 'obscene' END,
      CASE WHEN threat = 1 THEN 'threat' END,
      CASE WHEN insult = 1 THEN 'insult' END,
      CASE WHEN identity_hate = 1 THEN 'identity_hate' END], lambda x: x IS NOT NULL) AS violated_labels
  FROM talk_comments)
WHERE toxic = 0 AND len(violated_labels) > 0
