-- Every county cell of every wage line, with its figures read.
WITH cells AS (
    SELECT *, unnest(headers) AS header, generate_subscripts(headers, 1)::INT AS column_no
    FROM {{wage_lines}}
)
SELECT origin, file_path, line_no, column_no, header, year, figures[column_no] AS figure,
       column_no = len(headers) AS is_last,
       trim(replace(header, 'County', ''), $white_space) AS county,
       trim(replace(lower(header), 'county', ''), $white_space) AS strict_key,
       trim(replace(replace(lower(header), 'county', ''), 'city', ''), $white_space) AS loose_key,
       try_cast(regexp_extract(trim(replace(figures[column_no], ',', ''), $white_space),
                               '^[0-9]{1,9}$') AS INT) AS wage,
       try_cast(regexp_extract(trim(replace(statewide, ',', ''), $white_space),
                               '^[0-9]{1,9}$') AS INT) AS state_wage
FROM cells
