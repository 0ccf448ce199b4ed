WITH newest AS (
    SELECT ai_combined, upload_id, address, city, program, enforcement_action,
           enforcement_action_no AS enforcement_number, zip AS zip_code,
           (SELECT max(county_id) FROM {{keyed_counties}} AS known
            WHERE known.strict_key = cleaned.strict_key) AS county_id,
           enforcement_action_issued, case_closed, media
    FROM {{cleaned_records}} AS cleaned WHERE origin = 'tables' AND source = 'water' AND fits
    QUALIFY row_number() OVER (PARTITION BY ai_combined ORDER BY record_id DESC) = 1
),
differing AS (SELECT * FROM newest EXCEPT SELECT * FROM stored_water)
SELECT *, CASE WHEN ai_combined IN (SELECT ai_combined FROM stored_water) THEN 'updated'
               ELSE 'inserted' END AS change
FROM differing
UNION ALL
SELECT *, 'unchanged' FROM stored_water ANTI JOIN differing USING (ai_combined)
