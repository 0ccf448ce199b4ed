SELECT record_id, ai_combined FROM {{clean_air_feed}}
