SELECT * FROM {{raw_wage_cells}} WHERE header LIKE '%County%'
