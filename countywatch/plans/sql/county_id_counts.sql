SELECT county_id, year, count(*) AS total_enforcements
FROM {{stored_enforcements}} WHERE county_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
