SELECT *, trim(replace(lower(county_name), 'county', ''), $white_space) AS strict_key,
       trim(replace(replace(lower(county_name), 'county', ''), 'city', ''), $white_space) AS loose_key
FROM stored_counties
