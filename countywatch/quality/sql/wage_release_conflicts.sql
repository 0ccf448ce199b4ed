SELECT strict_key AS county, year, count(*) AS cells,
       first(wage ORDER BY file_path, line_no, column_no) AS first_wage,
       last(wage ORDER BY file_path, line_no, column_no) AS last_wage,
       min(wage) AS min_wage, max(wage) AS max_wage
FROM {{wage_cells}}
WHERE origin = 'files' AND strict_key <> '' AND year IS NOT NULL AND wage IS NOT NULL
GROUP BY strict_key, year HAVING count(DISTINCT wage) > 1
