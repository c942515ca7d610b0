WITH {{_complete_checkups}}
SELECT n_rows, n_complete, n_rows - n_complete AS n_incomplete,
       CASE WHEN n_rows > 0 THEN n_complete / n_rows END AS retention
FROM (SELECT (SELECT count(*) FROM heart_checkups)::BIGINT AS n_rows,
             (SELECT count(*) FROM complete_checkups)::BIGINT AS n_complete)
