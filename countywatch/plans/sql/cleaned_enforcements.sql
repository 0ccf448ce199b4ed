SELECT record_id, ai_combined, county, date_text, city, state, zip, source
FROM {{cleaned_records}} WHERE origin = 'tables'
