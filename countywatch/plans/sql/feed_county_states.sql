SELECT county_name, CASE WHEN county_name LIKE '%Outside of State%' THEN 'N/A' ELSE 'MD' END AS state
FROM {{feed_county_names}}
