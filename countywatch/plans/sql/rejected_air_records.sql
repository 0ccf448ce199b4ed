SELECT record_id, concat_ws('; ',
       CASE WHEN length(ai_combined) > 255 THEN 'ai_combined: too_long' END,
       CASE WHEN length(achieved_date) > 255 THEN 'achieved_date: too_long' END,
       CASE WHEN length(action_description) > 255 THEN 'action_description: too_long' END,
       CASE WHEN length(addressinfo) > 255 THEN 'address: too_long' END,
       CASE WHEN length(city) > 50 THEN 'city: too_long' END,
       CASE WHEN length(documents) > 255 THEN 'documents: too_long' END) AS reason
FROM {{clean_air_feed}} WHERE reason <> ''
