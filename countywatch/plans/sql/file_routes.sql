SELECT file_path, route FROM {{named_files}}
