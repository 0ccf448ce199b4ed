SELECT *, regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.[^.]*$', '') AS dataset,
       regexp_extract(file_path, '\.([^./]*)$', 1) AS extension,
       CASE WHEN contains(file_path, '.csv') THEN 'csv'
            WHEN contains(file_path, '.json') THEN 'json' ELSE 'none' END AS route
FROM landed_files
