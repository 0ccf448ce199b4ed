SELECT record_id, string_split(city_state_zip, ',')[3] AS zip_text, zip
FROM air_feed JOIN {{clean_air_feed}} USING (record_id)
