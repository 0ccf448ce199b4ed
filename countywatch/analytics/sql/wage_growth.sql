WITH wages AS (
    SELECT *, CASE WHEN wage > 0 THEN wage END AS positive,
           min(year) OVER (PARTITION BY county_id) AS first_year
    FROM {{wage_observations}}
)
SELECT this.county_id, this.year, county_name AS county, this.wage,
       this.positive / earlier.positive - 1 AS growth,
       pow(this.positive / base.positive, 1 / nullif(this.year - base.year, 0)) - 1 AS compound_growth,
       CASE WHEN wage_that_year > 0 THEN this.positive / wage_that_year END AS state_ratio,
       (rank() OVER (PARTITION BY this.year ORDER BY this.wage DESC))::INT AS wage_rank
FROM wages AS this
JOIN wages AS base ON base.county_id = this.county_id AND base.year = this.first_year
LEFT JOIN wages AS earlier ON earlier.county_id = this.county_id AND earlier.year = this.year - 1
LEFT JOIN stored_counties ON stored_counties.county_id = this.county_id
LEFT JOIN stored_state_wages ON wage_year = this.year
