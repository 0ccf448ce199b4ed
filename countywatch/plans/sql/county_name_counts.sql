SELECT county, year, total_enforcements::BIGINT AS total_enforcements, source FROM {{stored_counts}}
