SELECT file_path, dataset, extension FROM {{named_files}}
