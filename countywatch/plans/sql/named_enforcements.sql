SELECT source, ai_combined, county, year FROM {{stored_enforcements}}
