SELECT trim(replace(replace(lower(county_name), 'county', ''), 'city', ''), $white_space) AS match_key,
       max(county_id) AS county_id, count(*) AS candidates
FROM (FROM stored_counties UNION ALL FROM {{new_feed_counties}}) GROUP BY 1
