WITH {{_census_test}}
SELECT * FROM census_test
