SELECT max(response_id) AS response_id
FROM {{json_documents}} WHERE origin = 'responses' AND elements IS NOT NULL
GROUP BY dataset, url
