SELECT dataset, nullif(url, '') AS url, position, ai_combined, county, date_text, city, state, zip
FROM {{cleaned_records}} JOIN {{newest_good_responses}} USING (response_id)
