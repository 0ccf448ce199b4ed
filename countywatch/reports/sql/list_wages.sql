SELECT (row_number() OVER (ORDER BY county NULLS LAST, year, wage_for_county))::INT AS position,
       county, year, wage_for_county
FROM {{stored_wages}} QUALIFY position <= 1000
