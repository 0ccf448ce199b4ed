WITH fields AS (
    SELECT 'air_feed' AS table_name, to_json(air_feed) AS line FROM air_feed
    UNION ALL SELECT 'water_feed', to_json(water_feed) FROM water_feed
    UNION ALL SELECT 'wage_sheet', to_json(wage_sheet) FROM wage_sheet
),
cells AS (
    SELECT table_name, unnest(json_keys(line)) AS column_name, unnest(json_type(line, '$.*')) AS kind
    FROM fields
),
listed AS (
    SELECT 'air_feed' AS table_name, column_name FROM (DESCRIBE air_feed)
    UNION ALL SELECT 'water_feed', column_name FROM (DESCRIBE water_feed)
    UNION ALL SELECT 'wage_sheet', column_name FROM (DESCRIBE wage_sheet)
)
SELECT table_name, column_name, count(kind) AS row_count,
       count(*) FILTER (kind = 'NULL') AS null_count
FROM listed LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
