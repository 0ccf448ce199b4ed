SELECT record_id, county, loose_id AS county_id
FROM air_feed LEFT JOIN (FROM {{county_match_audit}} WHERE source = 'air') USING (county)
