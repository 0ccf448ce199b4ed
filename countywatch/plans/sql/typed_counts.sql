SELECT county, year, total_enforcements, NULL::DOUBLE AS average_wage FROM {{stored_counts}}
