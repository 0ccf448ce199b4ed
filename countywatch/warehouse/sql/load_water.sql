SELECT ai_combined, upload_id, address, city, program, enforcement_action, enforcement_number,
       zip_code, county_id, enforcement_action_issued, case_closed, media, false AS is_new
FROM stored_water
UNION ALL
SELECT ai_combined, upload_id, address, city, program, enforcement_action, enforcement_action_no,
       zip, county_id, enforcement_action_issued, case_closed, media, true
FROM {{new_facilities}} AS fresh
LEFT JOIN {{loose_county_ids}} AS ids ON fresh.key = ids.key AND stage = 'before'
WHERE source = 'water'
