SELECT * FROM talk_comments WHERE id = 'More'
