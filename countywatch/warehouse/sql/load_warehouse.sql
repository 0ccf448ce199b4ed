WITH events AS (
    SELECT 'counties' AS table_name, CASE WHEN is_new THEN 'inserted' ELSE 'before' END AS event
    FROM {{build_counties}}
    UNION ALL SELECT 'counties', 'offered' FROM {{offered_county_names}}
    UNION ALL SELECT 'counties', 'rejected' FROM {{offered_county_names}}
              WHERE length(county_name) > 50
    UNION ALL SELECT source || '_enforcements', 'before' FROM {{stored_enforcements}}
    UNION ALL SELECT source || '_enforcements', 'offered' FROM {{pooled_records}}
    UNION ALL SELECT source || '_enforcements', 'rejected' FROM {{cleaned_records}}
              WHERE origin = 'tables' AND NOT fits
    UNION ALL SELECT source || '_enforcements', 'inserted' FROM {{new_facilities}}
    UNION ALL SELECT source || '_enforcements', 'unplaced'
              FROM {{new_facilities}} ANTI JOIN {{loose_county_ids}} USING (key)
    UNION ALL SELECT 'state_wages', CASE WHEN is_new THEN 'inserted' ELSE 'before' END
              FROM {{load_state_wages}}
    UNION ALL SELECT 'state_wages', 'offered' FROM wage_sheet
    UNION ALL SELECT 'state_wages', 'rejected'
              FROM wage_sheet ANTI JOIN {{sound_state_wages}} USING (line_no)
    UNION ALL SELECT 'county_wages', 'before' FROM stored_county_wages
    UNION ALL SELECT 'county_wages', 'offered' FROM {{wage_cells}}
              WHERE origin = 'tables' AND line_no IS NOT NULL AND contains(header, 'County')
    UNION ALL SELECT 'county_wages', CASE WHEN inserted THEN 'inserted' ELSE 'rejected' END
              FROM {{checked_wage_cells}} WHERE stage = 'after' AND (inserted OR NOT sound)
    UNION ALL SELECT unnest(['counties', 'air_enforcements', 'water_enforcements', 'state_wages',
                             'county_wages']), 'listed'
),
counted AS (
    SELECT table_name, count(*) FILTER (event = 'before') AS rows_before,
           count(*) FILTER (event = 'offered') AS offered,
           count(*) FILTER (event = 'rejected') AS rejected,
           count(*) FILTER (event = 'inserted') AS inserted,
           count(*) FILTER (event = 'unplaced') AS without_county
    FROM events GROUP BY table_name
)
SELECT table_name, rows_before, offered, rejected, offered - rejected - inserted AS skipped,
       inserted, rows_before + inserted AS rows_after, without_county
FROM counted
