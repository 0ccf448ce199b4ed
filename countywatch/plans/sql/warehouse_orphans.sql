SELECT CASE table_name WHEN 'stored_county_wages' THEN 'county_wages'
            ELSE replace(table_name, 'stored_', '') || '_enforcements' END AS table_name,
       column_name.replace('wage_year', 'year') AS column_name, missing_value, orphan_rows
FROM {{foreign_key_orphans}}
