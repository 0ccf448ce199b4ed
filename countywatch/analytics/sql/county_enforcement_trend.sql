WITH series AS (
    SELECT county, year, coalesce(total_enforcements, 0)::BIGINT AS total
    FROM (SELECT DISTINCT county_name AS county FROM stored_counties)
    CROSS JOIN (SELECT wage_year::INT AS year FROM stored_state_wages)
    LEFT JOIN {{stored_counts}} USING (county, year)
)
SELECT county, year, total AS total_enforcements, total - lag(total) OVER over_years AS change,
       avg(total) OVER (over_years ROWS 2 PRECEDING) AS moving_average,
       (sum(total) OVER over_years)::BIGINT AS running_total,
       (rank() OVER (PARTITION BY year ORDER BY total DESC))::INT AS year_rank
FROM series WINDOW over_years AS (PARTITION BY county ORDER BY year)
