SELECT (SELECT coalesce(max(county_id), 0) FROM stored_counties)
           + row_number() OVER (ORDER BY county_name) AS county_id,
       county_name, state
FROM {{feed_county_states}} ANTI JOIN stored_counties USING (county_name)
