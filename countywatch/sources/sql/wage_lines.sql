-- The lines of the wage sheet and of the landed wage files. Headers count as lines too: that of a
-- file is its line 0, and that of the sheet has no number.
WITH padded AS (FROM wage_sheet UNION ALL BY NAME SELECT NULL::BIGINT AS line_no),
sheet AS (SELECT line_no, wage_year, statewide, date_created, to_json(padded) AS line FROM padded)
SELECT 'tables' AS origin, '' AS file_path, line_no, wage_year AS year, statewide, date_created,
       list_transform(json_keys(line)[5:], lambda name: array_to_string(list_transform(
           string_split(name, '_'), lambda word: upper(word[1]) || lower(word[2:])), ' ')) AS headers,
       json_extract_string(line, '$.*')[5:] AS figures
FROM sheet
UNION ALL
SELECT 'files', file_path, line.record_no,
       try_cast(regexp_extract(line.fields[list_position(head.fields, 'Year')], '^[0-9]{4}$') AS INT),
       line.fields[list_position(head.fields, 'STATEWIDE')],
       line.fields[list_position(head.fields, 'Date created')],
       head.fields[list_position(head.fields, 'STATEWIDE') + 1:],
       line.fields[list_position(head.fields, 'STATEWIDE') + 1:]
FROM {{csv_lines}} AS head JOIN {{csv_lines}} AS line USING (file_path)
WHERE head.record_no = 0 AND file_path LIKE '%.csv'
  AND list_has_all(head.fields, ['Year', 'STATEWIDE'])
