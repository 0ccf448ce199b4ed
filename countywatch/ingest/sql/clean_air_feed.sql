SELECT record_id, county, action_description, achieved_date, address AS addressinfo, documents,
       city, state, zip, ai_combined
FROM {{cleaned_records}} WHERE origin = 'tables' AND source = 'air'
