-- Response bodies and landed files; elements is null unless the text is a JSON array of objects.
WITH texts AS (
    SELECT 'responses' AS origin, response_id, NULL AS file_path, dataset, url, body AS content
    FROM feed_responses WHERE status_code = 200
    UNION ALL
    SELECT 'files', NULL, file_path, regexp_extract(file_path, '([^/]*)\.json$', 1), NULL, file_text
    FROM landed_files
),
parsed AS (SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS document FROM texts),
listed AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM parsed
)
SELECT origin, response_id, file_path, dataset, url,
       CASE WHEN len(list_filter(items, lambda item: coalesce(json_type(item), '') <> 'OBJECT')) = 0
            THEN items END AS elements
FROM listed
