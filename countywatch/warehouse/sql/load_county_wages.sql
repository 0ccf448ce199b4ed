SELECT wage_for_county, wage_year::INT AS year, county_id, false AS is_new FROM stored_county_wages
UNION ALL
SELECT wage, year, county_id, true FROM {{checked_wage_cells}} WHERE stage = 'before' AND inserted
