SELECT file_path, line_no::INT AS record_no, column_no, year, header, figure, county_id
FROM {{wage_cells}} JOIN {{loose_county_ids}} ON loose_key = key AND stage = 'before'
WHERE origin = 'files' AND line_no > 0
