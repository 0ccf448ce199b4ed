WITH air AS (
    SELECT ai AS facility_id, count(*) AS air_actions, min(action_date) AS first_air
    FROM {{distinct_air_actions}} GROUP BY ALL
),
water AS (
    SELECT ai_id AS facility_id, count(*) AS water_cases, min(issued) AS first_water
    FROM {{current_water_cases}} WHERE issued IS NOT NULL GROUP BY ALL
)
SELECT facility_id, air_actions, water_cases, first_air, first_water,
       CASE WHEN first_air < first_water THEN 'air' WHEN first_water < first_air THEN 'water'
            ELSE 'both' END AS first_source
FROM air JOIN water USING (facility_id)
