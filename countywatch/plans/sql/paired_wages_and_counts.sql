SELECT county, year, wage_for_county, total_enforcements
FROM {{stored_wages}} FULL JOIN {{county_name_counts}} USING (county, year)
