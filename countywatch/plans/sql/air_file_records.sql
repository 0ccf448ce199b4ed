SELECT file_path, position, facility_id AS ai, facility_name, county, action_description,
       achieved_date, address AS addressinfo, city_state_zip,
       CASE WHEN has_documents THEN {'url': document_url} END AS documents
FROM {{delivered_records}} WHERE origin = 'files' AND source = 'air'
