-- The sheet's cells under a matched County header: whether each is sound, and is inserted.
WITH matched AS (
    SELECT stage, county_id, year, wage, column_no, line_no,
           coalesce(wage IS NOT NULL AND year IN (SELECT year FROM {{load_state_wages}}), false)
               AS sound
    FROM {{wage_cells}} JOIN {{loose_county_ids}} ON loose_key = key
    WHERE origin = 'tables' AND line_no IS NOT NULL AND contains(header, 'County')
)
SELECT *, sound AND wage NOT IN (SELECT wage_for_county FROM stored_county_wages)
          AND row_number() OVER (PARTITION BY stage, sound, wage ORDER BY column_no, line_no) = 1
              AS inserted
FROM matched
