-- The fields of every non-empty line of the landed CSV files. The header is record 0.
WITH files AS (
    SELECT file_path, regexp_extract_all(file_text, '("[^"]*"|[^"\r\n])+') AS records
    FROM landed_files WHERE contains(file_path, '.csv')
),
numbered AS (
    SELECT file_path, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
    FROM files
)
SELECT file_path, record_no::INT AS record_no,
       list_transform(
           regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
           lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
       ) AS fields
FROM numbered
