SELECT dataset, url, count(*) AS attempts, count(*) FILTER (status_code IS NULL) AS no_connection,
       count(*) FILTER (status_code <> 200) AS bad_status,
       count(*) FILTER (status_code = 200 AND elements IS NULL) AS unreadable,
       count(elements) AS good, max(response_id) FILTER (elements IS NOT NULL) AS last_good_id,
       arg_max(len(elements), response_id)::INT AS last_good_records,
       last_good_id IS DISTINCT FROM max(response_id) AS is_stale
FROM feed_responses LEFT JOIN {{json_documents}} USING (response_id, dataset, url)
GROUP BY dataset, url
