SELECT ai_combined, record_id, achieved_date FROM {{clean_air_feed}}
QUALIFY record_id = min(record_id) OVER (PARTITION BY ai_combined)
