WITH {{_null_cells}}
SELECT * FROM null_profile
