SELECT county_id, county_name, state_code AS state,
       (row_number() OVER (ORDER BY county_name, county_id))::INT AS position
FROM stored_counties WHERE county_name ILIKE '%or%' QUALIFY position <= 200
