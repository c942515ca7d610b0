WITH {{_census_prepared}}
SELECT income, n_train, (row_number() OVER (ORDER BY n_train DESC, income) - 1)::INTEGER AS label_index
FROM (SELECT income, count(*)::BIGINT AS n_train FROM census_train_prepared GROUP BY income)
