SELECT record_id, documents FROM {{clean_air_feed}}
