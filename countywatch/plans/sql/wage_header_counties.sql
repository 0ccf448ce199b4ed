SELECT DISTINCT header, county FROM {{wage_cells}} WHERE origin = 'files'
