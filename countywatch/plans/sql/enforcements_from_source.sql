SELECT * FROM {{named_enforcements}} WHERE source = 'water'
