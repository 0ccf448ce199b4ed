SELECT record_id, county, address, upload_id, program, enforcement_action, enforcement_action_no,
       enforcement_action_issued, case_closed, media, city, state, zip, ai_combined
FROM {{cleaned_records}} WHERE origin = 'tables' AND source = 'water'
