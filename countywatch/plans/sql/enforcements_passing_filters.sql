SELECT * FROM {{named_enforcements}} WHERE county ILIKE '%wick%' AND source = 'air'
