SELECT response_id, position, dataset, url,
       coalesce(element ->> 'ai', element ->> 'ai_id') AS facility_id,
       coalesce(element ->> 'facility_name', element ->> 'ai_name') AS facility_name,
       element ->> 'county' AS county, element ->> 'city_state_zip' AS city_state_zip
FROM {{json_elements}} JOIN {{newest_good_responses}} USING (response_id)
