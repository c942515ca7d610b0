SELECT * FROM talk_comments WHERE toxic = 1
