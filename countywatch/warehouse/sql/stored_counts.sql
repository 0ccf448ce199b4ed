SELECT county, year, count(*)::INT AS total_enforcements, min(source) AS source
FROM {{stored_enforcements}} WHERE county IS NOT NULL AND year IS NOT NULL GROUP BY county, year
