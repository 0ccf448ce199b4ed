SELECT file_path, line_no::INT AS record_no, column_no, year, header, figure, wage
FROM {{wage_cells}} WHERE origin = 'files' AND line_no > 0
