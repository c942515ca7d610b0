WITH {{_census_test}}
SELECT dataset, trim(replace(income, '.', '')) AS income, count(*)::BIGINT AS n_rows
FROM (SELECT 'train' AS dataset, income FROM census_train
      UNION ALL SELECT 'test', income FROM census_test)
GROUP BY ALL
