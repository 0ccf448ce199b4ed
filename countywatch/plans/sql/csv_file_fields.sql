SELECT file_path, record_no, fields FROM {{csv_lines}}
