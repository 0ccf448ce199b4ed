SELECT county AS county_name, count(*) AS headers
FROM {{wage_cells}} WHERE origin = 'files' AND line_no = 0 AND NOT is_last GROUP BY county
