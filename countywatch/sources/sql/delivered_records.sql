-- Raw records of both feeds, from the feed tables, the responses and the landed files.
SELECT 'tables' AS origin, 'air' AS source, * EXCLUDE (ai, addressinfo, documents),
       ai AS facility_id, addressinfo AS address, documents.url AS document_url,
       documents IS NOT NULL AS has_documents
FROM air_feed
UNION ALL BY NAME
SELECT 'tables' AS origin, 'water' AS source, * EXCLUDE (ai_id, ai_name),
       ai_id AS facility_id, ai_name AS facility_name
FROM water_feed
UNION ALL BY NAME
SELECT * EXCLUDE (element), 'air' AS source, element ->> 'ai' AS facility_id,
       element ->> 'facility_name' AS facility_name, element ->> 'county' AS county,
       element ->> 'action_description' AS action_description,
       element ->> 'achieved_date' AS achieved_date, element ->> 'addressinfo' AS address,
       element ->> 'city_state_zip' AS city_state_zip,
       element ->> '$.documents.url' AS document_url,
       (element ->> 'documents') IS NOT NULL AS has_documents
FROM {{json_elements}} WHERE dataset = 'air_enforcement'
UNION ALL BY NAME
SELECT * EXCLUDE (element), 'water' AS source, element ->> 'ai_id' AS facility_id,
       element ->> 'ai_name' AS facility_name, element ->> 'county' AS county,
       element ->> 'address' AS address, element ->> 'city_state_zip' AS city_state_zip,
       element ->> 'upload_id' AS upload_id, element ->> 'program' AS program,
       element ->> 'enforcement_action' AS enforcement_action,
       element ->> 'enforcement_action_no' AS enforcement_action_no,
       element ->> 'enforcement_action_issued' AS enforcement_action_issued,
       element ->> 'case_closed' AS case_closed, element ->> 'media' AS media
FROM {{json_elements}} WHERE dataset = 'water_enforcement'
