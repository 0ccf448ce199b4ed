SELECT dataset, extension, count(*) AS files, sum(strlen(file_text))::BIGINT AS total_bytes,
       count(*) FILTER (file_text = '') AS empty_files, count(DISTINCT file_text) AS distinct_texts,
       first(file_path ORDER BY modified_at DESC, file_path DESC) AS newest_path
FROM {{named_files}} GROUP BY dataset, extension
