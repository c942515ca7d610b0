WITH {{_census_test}}
SELECT c.line_no, l.line, len(c.f)::INTEGER AS n_fields, c.reason
FROM census_checked c JOIN census_test_lines l USING (line_no)
WHERE c.reason IS NOT NULL
