WITH wages AS (SELECT * FROM {{wage_observations}} WHERE wage > 0),
fits AS (
    SELECT county_id, count(*) AS used, regr_intercept(ln(wage), year) AS a,
           CASE WHEN count(*) >= 3 THEN regr_slope(ln(wage), year) END AS b
    FROM wages GROUP BY county_id
),
counts AS (
    SELECT county_id, year, count(*) AS total_enforcements
    FROM {{stored_enforcements}} ANTI JOIN wages USING (county_id, year)
    WHERE county_id IS NOT NULL AND year BETWEEN 1900 AND 2100 GROUP BY ALL
)
SELECT counts.*, coalesce(used, 0)::INT AS years_used, exp(a + b * year) AS estimated_wage,
       exp(b) - 1 AS yearly_growth
FROM counts LEFT JOIN fits USING (county_id)
