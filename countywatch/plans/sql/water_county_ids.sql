SELECT record_id, county, raw_id AS county_id
FROM water_feed LEFT JOIN (FROM {{county_match_audit}} WHERE source = 'water') USING (county)
