-- All delivered records, cleaned, and whether they fit the warehouse's length limits.
WITH cleaned AS (
    SELECT origin, source, record_id, response_id, file_path, dataset, url, position,
           coalesce(facility_id, 'nan') || ' - ' || coalesce(facility_name, 'nan') AS ai_combined,
           nullif(county, '') AS county, nullif(address, '') AS address,
           nullif(action_description, '') AS action_description,
           nullif(achieved_date, '') AS achieved_date,
           '{''url'': ''' || document_url || '''}' AS documents,
           nullif(upload_id, '') AS upload_id, nullif(program, '') AS program,
           nullif(enforcement_action, '') AS enforcement_action,
           nullif(enforcement_action_no, '') AS enforcement_action_no,
           nullif(enforcement_action_issued, '') AS enforcement_action_issued,
           nullif(case_closed, '') AS case_closed, nullif(media, '') AS media,
           nullif(string_split(city_state_zip, ',')[1], '') AS city,
           nullif(string_split(city_state_zip, ',')[2], '') AS state,
           coalesce(try_cast(regexp_extract(
               trim(string_split(string_split(city_state_zip, ',')[3], '-')[1], $white_space),
               '^([0-9]{1,9})(\.[0-9]+)?$', 1) AS INT), 0) AS zip
    FROM {{delivered_records}}
)
SELECT *, coalesce(achieved_date, case_closed) AS date_text,
       trim(replace(lower(county), 'county', ''), $white_space) AS strict_key,
       trim(replace(replace(lower(county), 'county', ''), 'city', ''), $white_space) AS loose_key,
       list_max(list_transform(
           [ai_combined, address, city, action_description, achieved_date, documents, upload_id,
            program, enforcement_action, enforcement_action_no, enforcement_action_issued,
            case_closed, media], lambda value: length(value))) <= 255
       AND (source = 'water' OR coalesce(length(city), 0) <= 50) AS fits
FROM cleaned
