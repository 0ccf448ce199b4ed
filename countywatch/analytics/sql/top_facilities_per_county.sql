WITH tallies AS (
    SELECT county, year(action_date)::INT AS year, ai, count(*) AS actions,
           max(action_date) AS last_date
    FROM {{distinct_air_actions}} WHERE county IS NOT NULL GROUP BY ALL
)
SELECT county, year,
       (row_number() OVER (PARTITION BY county, year ORDER BY actions DESC, last_date DESC, ai))::INT
           AS position,
       ai, actions, last_date, actions / sum(actions) OVER (PARTITION BY county, year) AS share
FROM tallies QUALIFY position <= 5
