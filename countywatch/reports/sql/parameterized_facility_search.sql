SELECT source, ai_combined, county, city, year
FROM {{stored_enforcements}} WHERE contains(lower(ai_combined), '''s') AND year BETWEEN 2012 AND 2016
