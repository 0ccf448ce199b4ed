SELECT county_id, county_name AS county, wage_year::INT AS year,
       wage_for_county::DOUBLE AS wage_for_county
FROM stored_county_wages LEFT JOIN stored_counties USING (county_id)
