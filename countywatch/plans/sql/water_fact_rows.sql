SELECT record_id, county, ai_combined, upload_id, address, city, program, enforcement_action,
       enforcement_action_no AS enforcement_number, zip AS zip_code, enforcement_action_issued,
       case_closed, media
FROM {{clean_water_feed}}
