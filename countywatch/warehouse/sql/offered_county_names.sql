SELECT county AS county_name FROM {{pooled_records}} WHERE county <> ''
UNION
SELECT county FROM {{wage_cells}} WHERE origin = 'tables' AND NOT is_last
