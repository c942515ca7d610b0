WITH {{_census_prepared}},
n_onehot AS (SELECT sum(width)::INTEGER AS n FROM census_widths)
SELECT (o.offset_ + d.category_index)::INTEGER AS slot, d.column_name || '=' || d.category AS name,
       d.column_name AS source_column
FROM census_dictionary d JOIN census_offsets o USING (column_name)
UNION ALL
SELECT ((SELECT n FROM n_onehot) + i)::INTEGER AS slot, c AS name, c AS source_column
FROM (SELECT unnest(['age', 'fnlwgt', 'education_num', 'capital_gain', 'capital_loss', 'hours_per_week']) AS c,
             unnest(range(6)) AS i)
