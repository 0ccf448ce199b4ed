SELECT source, ai_combined, county_id, year FROM {{stored_enforcements}}
