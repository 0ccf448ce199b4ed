SELECT county_id, county_name, state_code AS state, false AS is_new FROM stored_counties
UNION ALL
SELECT (SELECT coalesce(max(county_id), 0) FROM stored_counties)
           + row_number() OVER (ORDER BY county_name),
       county_name, CASE WHEN contains(county_name, 'Outside of State') THEN 'N/A' ELSE 'MD' END, true
FROM {{offered_county_names}}
WHERE length(county_name) <= 50 AND county_name NOT IN (SELECT county_name FROM stored_counties)
