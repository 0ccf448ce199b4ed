SELECT line_no, wage_year AS year, date_created,
       try_cast(regexp_extract(trim(replace(statewide, ',', ''), $white_space),
                               '^[0-9]{1,9}$') AS INT) AS wage
FROM wage_sheet
WHERE wage_year IS NOT NULL AND wage IS NOT NULL AND coalesce(length(date_created), 0) <= 50
