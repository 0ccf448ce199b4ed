SELECT * FROM {{named_enforcements}} WHERE county ILIKE '%o_a%'
