WITH pairs AS (
    SELECT response_id AS current_id,
           lag(response_id) OVER (PARTITION BY dataset, url ORDER BY response_id) AS previous_id
    FROM {{json_documents}} WHERE origin = 'responses' AND elements IS NOT NULL
    QUALIFY previous_id IS NOT NULL
),
later AS (
    SELECT * EXCLUDE (response_id, position)
    FROM pairs JOIN {{delivered_records}} ON response_id = current_id
),
earlier AS (
    SELECT * EXCLUDE (response_id, position)
    FROM pairs JOIN {{delivered_records}} ON response_id = previous_id
),
events AS (
    SELECT *, 'added' AS event FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT *, 'later' FROM later
    UNION ALL SELECT *, 'earlier' FROM earlier
)
SELECT current_id AS response_id, facility_id, previous_id,
       count(*) FILTER (event = 'added') AS added, count(*) FILTER (event = 'removed') AS removed,
       CASE WHEN NOT bool_or(event = 'earlier') THEN 'appeared'
            WHEN NOT bool_or(event = 'later') THEN 'vanished' ELSE 'changed' END AS change
FROM events GROUP BY current_id, facility_id, previous_id HAVING added + removed > 0
