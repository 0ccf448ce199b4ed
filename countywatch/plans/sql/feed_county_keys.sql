SELECT county_name,
       trim(replace(replace(lower(county_name), 'county', ''), 'city', ''), $white_space) AS match_key
FROM {{feed_county_names}}
