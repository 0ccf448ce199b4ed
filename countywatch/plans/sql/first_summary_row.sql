SELECT * FROM {{enforcement_summary}} WHERE position = 1
