SELECT ai_combined, record_id FROM {{clean_air_feed}} ANTI JOIN stored_air USING (ai_combined)
