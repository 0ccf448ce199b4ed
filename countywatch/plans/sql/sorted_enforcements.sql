SELECT * FROM {{named_enforcements}} ORDER BY county NULLS LAST, year NULLS LAST
