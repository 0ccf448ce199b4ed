-- The rows of both feed tables, with the county, ZIP, date and year that analyses read from them.
WITH pooled AS (
    SELECT 'air' AS source, record_id, fetched_at, ai AS facility_id, facility_name, county,
           addressinfo AS address, city_state_zip, action_description AS action,
           NULL::VARCHAR AS case_no, achieved_date AS action_text, achieved_date AS counted_text
    FROM air_feed
    UNION ALL
    SELECT 'water', record_id, fetched_at, ai_id, ai_name, county, address, city_state_zip,
           enforcement_action, enforcement_action_no, enforcement_action_issued, case_closed
    FROM water_feed
)
SELECT *, fetched_at::DATE AS fetch_day,
       coalesce(facility_id, 'nan') || ' - ' || coalesce(facility_name, 'nan') AS ai_combined,
       nullif(trim(replace(lower(county), 'county', ''), $white_space), '') AS county_key,
       nullif(regexp_extract(trim(string_split(city_state_zip, ',')[3], $white_space),
                             '^[0-9]{5}'), '') AS zip,
       try_cast(regexp_extract(action_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS action_date,
       try_cast(regexp_extract(counted_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS counted_date,
       try_cast(regexp_extract(counted_text, '^[0-9]{4}') AS INT) AS counted_year
FROM pooled
