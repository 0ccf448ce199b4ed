SELECT county_id, wage_year::INT AS year, max(wage_for_county) AS wage,
       (SELECT count(*) FROM {{stored_enforcements}} AS fact
        WHERE fact.county_id = wages.county_id AND fact.year = wages.wage_year) AS total
FROM stored_county_wages AS wages GROUP BY county_id, wage_year
