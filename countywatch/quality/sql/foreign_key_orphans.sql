WITH children AS (
    SELECT 'stored_air' AS table_name, county_id FROM stored_air
    UNION ALL SELECT 'stored_water', county_id FROM stored_water
    UNION ALL SELECT 'stored_county_wages', county_id FROM stored_county_wages
)
SELECT table_name, 'county_id' AS column_name, county_id AS missing_value, count(*) AS orphan_rows
FROM children ANTI JOIN stored_counties USING (county_id) WHERE county_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'stored_county_wages', 'wage_year', wage_year, count(*)
FROM stored_county_wages ANTI JOIN stored_state_wages USING (wage_year) GROUP BY ALL
