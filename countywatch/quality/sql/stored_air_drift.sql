WITH newest AS (
    SELECT * FROM {{clean_air_feed}}
    QUALIFY record_id = max(record_id) OVER (PARTITION BY ai_combined)
),
compared AS (
    SELECT ai_combined, record_id, kept.ai_combined IS NULL AS is_new, concat_ws(',',
           CASE WHEN addressinfo IS DISTINCT FROM nullif(address, '') THEN 'address' END,
           CASE WHEN newest.city IS DISTINCT FROM nullif(kept.city, '') THEN 'city' END,
           CASE WHEN zip IS DISTINCT FROM zip_code THEN 'zip_code' END) AS differing
    FROM newest FULL JOIN stored_air AS kept USING (ai_combined)
)
SELECT ai_combined,
       CASE WHEN is_new THEN 'feed_only' WHEN record_id IS NULL THEN 'stored_only'
            WHEN differing <> '' THEN 'changed' ELSE 'same' END AS status,
       CASE WHEN status = 'changed' THEN differing END AS changed_columns, record_id
FROM compared
