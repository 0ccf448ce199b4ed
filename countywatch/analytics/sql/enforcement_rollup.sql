SELECT grouping(county, year, source)::INT AS level, county, year, source,
       count(*) AS total_enforcements, count(DISTINCT ai_combined) AS facilities
FROM {{stored_enforcements}} GROUP BY CUBE (county, year, source) HAVING count(*) > 0
