WITH placed AS (
    SELECT *, (4 * (row_number() OVER (PARTITION BY year ORDER BY wage, county_id) - 1)
               // count(*) OVER (PARTITION BY year) + 1)::INT AS quartile
    FROM {{wage_observations}}
)
SELECT year, quartile, count(*) AS counties, min(wage) AS min_wage, max(wage) AS max_wage,
       sum(total)::BIGINT AS total_enforcements,
       sum(total) / nullif(sum(sum(total)) OVER (PARTITION BY year), 0) AS share
FROM placed GROUP BY year, quartile
