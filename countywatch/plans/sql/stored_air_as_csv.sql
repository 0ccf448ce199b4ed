SELECT nullif(ai_combined, '') AS ai_combined, nullif(achieved_date, '') AS achieved_date,
       nullif(action_description, '') AS action_description, nullif(address, '') AS address,
       nullif(city, '') AS city, zip_code, county_id, nullif(documents, '') AS documents
FROM stored_air
