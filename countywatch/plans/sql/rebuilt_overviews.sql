-- The overview of a warehouse built from scratch under the corrected rules, for each origin.
WITH offered AS (
    SELECT origin, county FROM {{cleaned_records}} UNION SELECT origin, county FROM {{wage_cells}}
),
dimension AS (
    SELECT origin, trim(replace(lower(county), 'county', ''), $white_space) AS strict_key,
           max(county) AS name
    FROM offered WHERE length(county) <= 50 GROUP BY ALL
),
kept AS (
    SELECT origin, strict_key, try_cast(regexp_extract(date_text, '^[0-9]{4}') AS INT) AS year
    FROM {{cleaned_records}} WHERE fits
    QUALIFY row_number() OVER (
        PARTITION BY origin, source, ai_combined ORDER BY record_id, file_path, position) = 1
),
counts AS (
    SELECT origin, name, year, count(*) AS total
    FROM kept JOIN dimension USING (origin, strict_key) WHERE year IS NOT NULL GROUP BY ALL
),
state_years AS (SELECT origin, year FROM {{wage_cells}} WHERE state_wage IS NOT NULL),
wages AS (
    SELECT origin, name, year, first(wage ORDER BY file_path, line_no, column_no) AS first_wage
    FROM {{wage_cells}} JOIN dimension USING (origin, strict_key)
    SEMI JOIN state_years USING (origin, year)
    WHERE wage IS NOT NULL GROUP BY ALL
)
SELECT origin, name AS county, year, coalesce(total, 0)::INT AS total_enforcements,
       first_wage::DOUBLE AS average_wage
FROM wages FULL JOIN counts USING (origin, name, year)
