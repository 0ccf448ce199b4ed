-- The stored air and water rows with their county name and year.
WITH pooled AS (
    SELECT 'air' AS source, ai_combined, address, city, zip_code, county_id,
           achieved_date AS date_text
    FROM stored_air
    UNION ALL
    SELECT 'water', ai_combined, address, city, zip_code, county_id, case_closed FROM stored_water
)
SELECT pooled.*, county_name AS county,
       try_cast(regexp_extract(date_text, '^[0-9]{4}') AS INT) AS year
FROM pooled LEFT JOIN stored_counties USING (county_id)
