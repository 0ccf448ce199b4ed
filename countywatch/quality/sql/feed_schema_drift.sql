WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS total
    FROM {{json_elements}} WHERE origin = 'responses'
),
entries AS (
    SELECT dataset, total, response_id, position, unnest(json_keys(element)) AS key_name,
           unnest(json_type(element, '$.*')) AS kind,
           generate_subscripts(json_keys(element), 1) AS key_no
    FROM used
),
last_entries AS (
    SELECT * FROM entries
    QUALIFY key_no = max(key_no) OVER (PARTITION BY response_id, position, key_name)
)
SELECT dataset, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS records, count(*) / any_value(total) AS share,
       min(response_id) AS first_response_id,
       CASE dataset
           WHEN 'air_enforcement' THEN key_name IN ('ai', 'facility_name', 'county',
               'action_description', 'achieved_date', 'addressinfo', 'city_state_zip', 'documents')
           WHEN 'water_enforcement' THEN key_name IN ('ai_id', 'ai_name', 'county', 'address',
               'city_state_zip', 'upload_id', 'program', 'enforcement_action',
               'enforcement_action_no', 'enforcement_action_issued', 'case_closed', 'media')
           ELSE false END AS declared
FROM last_entries GROUP BY 1, 2, 3
