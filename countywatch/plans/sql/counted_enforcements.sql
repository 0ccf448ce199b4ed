SELECT * FROM {{named_enforcements}} WHERE county IS NOT NULL AND year IS NOT NULL
