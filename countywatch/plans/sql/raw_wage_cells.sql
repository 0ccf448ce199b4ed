SELECT * EXCLUDE (wage) FROM {{parsed_wage_cells}}
