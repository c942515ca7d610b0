WITH {{_census_prepared}}
SELECT * FROM census_dictionary
