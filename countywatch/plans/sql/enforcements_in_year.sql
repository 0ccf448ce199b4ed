SELECT * FROM {{named_enforcements}} WHERE year = 2016
