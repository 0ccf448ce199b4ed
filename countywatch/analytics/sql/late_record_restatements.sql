SELECT county, year(action_date)::INT AS year,
       count(*) FILTER (arrived <= make_date(year(action_date), 12, 31)) AS known_at_year_end,
       count(*) FILTER (arrived <= make_date(year(action_date) + 1, 12, 31)) AS known_a_year_later,
       count(*) AS final_count, max(arrived) AS last_arrival
FROM {{distinct_air_actions}} WHERE county IS NOT NULL GROUP BY 1, 2
