WITH facts AS (
    SELECT county_id, year FROM {{stored_enforcements}}
    UNION ALL
    SELECT county_id, year FROM {{new_facilities}} JOIN {{loose_county_ids}} USING (key)
    WHERE stage = 'after'
),
counts AS (
    SELECT county_name AS county, year, count(*) AS total
    FROM facts JOIN {{build_counties}} USING (county_id) WHERE year IS NOT NULL GROUP BY ALL
),
all_wages AS (
    SELECT county_id, year, wage_for_county FROM {{stored_wages}}
    UNION ALL
    SELECT county_id, year, wage FROM {{checked_wage_cells}} WHERE stage = 'after' AND inserted
),
wages AS (
    SELECT county_name AS county, year, wage_for_county
    FROM all_wages LEFT JOIN {{build_counties}} USING (county_id)
)
SELECT county, year, coalesce(total, 0)::INT AS total_enforcements, wage_for_county AS average_wage
FROM wages FULL JOIN counts USING (county, year)
