SELECT response_id, position, dataset, url, facility_id AS ai_id, facility_name AS ai_name, county,
       address, city_state_zip, upload_id, program, enforcement_action, enforcement_action_no,
       enforcement_action_issued, case_closed, media
FROM {{delivered_records}} WHERE origin = 'responses' AND source = 'water'
