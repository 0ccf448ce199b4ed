SELECT table_name, rows_before AS row_count FROM {{load_warehouse}}
