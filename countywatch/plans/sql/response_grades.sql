SELECT response_id, url, status_code,
       CASE WHEN status_code IS NULL THEN 'no_connection' WHEN status_code <> 200 THEN 'bad_status'
            WHEN elements IS NULL THEN 'unreadable' ELSE 'good' END AS outcome,
       len(elements)::INT AS records
FROM feed_responses LEFT JOIN {{json_documents}} USING (response_id, url)
