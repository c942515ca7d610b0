SELECT patient_id,
       CASE WHEN substr(md5('20250510:' || CAST(patient_id AS VARCHAR)), 1, 8) < 'cccccccd'
            THEN 'train' ELSE 'test' END AS fold,
       count(*)::BIGINT AS n_rows
FROM heart_checkups GROUP BY patient_id
