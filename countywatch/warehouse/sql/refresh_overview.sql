SELECT county, year, coalesce(total_enforcements, 0) AS total_enforcements,
       wage_for_county AS average_wage
FROM {{stored_wages}} FULL JOIN {{stored_counts}} USING (county, year)
