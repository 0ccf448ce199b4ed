SELECT wage_year::INT AS year, wage_that_year, date_created, false AS is_new FROM stored_state_wages
UNION ALL
SELECT year, wage, date_created, true
FROM {{sound_state_wages}} WHERE year NOT IN (SELECT wage_year FROM stored_state_wages)
QUALIFY row_number() OVER (PARTITION BY year ORDER BY line_no) = 1
