SELECT ai_combined, achieved_date, action_description, address, city, zip_code, county_id, documents,
       false AS is_new
FROM stored_air
UNION ALL
SELECT ai_combined, achieved_date, action_description, address, city, zip, county_id, documents, true
FROM {{new_facilities}} AS fresh
LEFT JOIN {{loose_county_ids}} AS ids ON fresh.key = ids.key AND stage = 'before'
WHERE source = 'air'
