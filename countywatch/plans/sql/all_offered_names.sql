SELECT county_name FROM {{feed_county_names}} UNION SELECT county_name FROM {{offered_header_names}}
