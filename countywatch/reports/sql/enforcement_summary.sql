SELECT *, (row_number() OVER (ORDER BY county, year))::INT AS position
FROM {{stored_counts}} QUALIFY position <= 1000
