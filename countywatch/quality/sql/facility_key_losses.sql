WITH contents AS (
    SELECT 'air' AS source, record_id,
           to_json((ai, facility_name, county, action_description, achieved_date, addressinfo,
                    city_state_zip, documents))::VARCHAR AS content
    FROM air_feed
    UNION ALL
    SELECT 'water', record_id,
           to_json([ai_id, ai_name, county, address, city_state_zip, upload_id, program,
                    enforcement_action, enforcement_action_no, enforcement_action_issued,
                    case_closed, media])::VARCHAR
    FROM water_feed
),
marked AS (
    SELECT source, counted_year AS year, content, record_id = min(record_id) OVER of_key AS is_kept,
           min(counted_year) OVER of_key AS earliest
    FROM {{pooled_records}} JOIN contents USING (source, record_id)
    WINDOW of_key AS (PARTITION BY source, ai_combined)
)
SELECT source, year, count(*) AS records, count(DISTINCT content) AS distinct_records,
       count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND earliest < year) AS kept_not_earliest
FROM marked GROUP BY source, year
