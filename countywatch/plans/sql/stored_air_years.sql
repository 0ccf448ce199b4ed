SELECT ai_combined, date_text AS achieved_date, year FROM {{stored_enforcements}} WHERE source = 'air'
