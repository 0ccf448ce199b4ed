WITH ids AS (SELECT strict_key, max(county_id) AS county_id FROM {{keyed_counties}} GROUP BY ALL),
winners AS (
    SELECT county_id, year, last(wage ORDER BY file_path, line_no, column_no) AS newest
    FROM {{wage_cells}} JOIN ids USING (strict_key)
    WHERE origin = 'files' AND year IS NOT NULL AND wage IS NOT NULL GROUP BY ALL
),
previous AS (
    SELECT county_id, wage_year::INT AS year, max(wage_for_county) AS previous_wage
    FROM stored_county_wages GROUP BY ALL
)
SELECT county_id, year, coalesce(newest, previous_wage) AS wage, previous_wage,
       CASE WHEN previous_wage IS NULL THEN 'inserted' WHEN newest <> previous_wage THEN 'updated'
            ELSE 'unchanged' END AS change
FROM winners FULL JOIN previous USING (county_id, year)
