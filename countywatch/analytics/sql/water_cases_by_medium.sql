WITH entries AS (
    SELECT DISTINCT record_id, trim(lower(unnest(string_split(media, ','))), $white_space) AS medium
    FROM {{current_water_cases}}
)
SELECT medium, program, year(issued)::INT AS year, count(*) AS cases, count(closed) AS closed_cases,
       count(DISTINCT ai_id) AS facilities
FROM {{current_water_cases}} LEFT JOIN (FROM entries WHERE medium <> '') USING (record_id)
GROUP BY ALL
