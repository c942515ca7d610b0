WITH {{_complete_checkups}}
SELECT * FROM complete_checkups
