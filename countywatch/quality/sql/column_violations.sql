WITH lengths AS (
    UNPIVOT (
        SELECT source || '_feed' AS table_name, record_id AS row_id, county, ai_combined, city,
               achieved_date, action_description, documents, upload_id, program, enforcement_action,
               enforcement_action_no, enforcement_action_issued, case_closed, media,
               CASE source WHEN 'air' THEN address END AS addressinfo,
               CASE source WHEN 'water' THEN address END AS address
        FROM {{cleaned_records}} WHERE origin = 'tables'
    ) ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE content
),
sheet AS (
    SELECT line_no, unnest(json_keys(to_json(wage_sheet))) AS column_name,
           unnest(json_extract_string(to_json(wage_sheet), '$.*')) AS content
    FROM wage_sheet
)
SELECT table_name, row_id, column_name, 'too_long' AS rule, length(content)::INT AS text_length
FROM lengths
WHERE length(content) > CASE WHEN column_name = 'county' THEN 50
                             WHEN column_name = 'city' AND table_name = 'air_feed' THEN 50 ELSE 255 END
UNION ALL
SELECT 'wage_sheet', line_no, column_name, 'too_long', length(content)::INT
FROM sheet WHERE column_name = 'date_created' AND length(content) > 50
UNION ALL
SELECT 'wage_sheet', line_no, column_name, 'missing', NULL
FROM sheet WHERE column_name <> 'date_created' AND content IS NULL
UNION ALL
SELECT 'wage_sheet', line_no, column_name, 'not_integer', NULL
FROM sheet
WHERE column_name NOT IN ('line_no', 'date_created', 'wage_year')
  AND NOT regexp_full_match(trim(replace(content, ',', ''), $white_space), '[0-9]{1,9}')
