WITH moves AS (
    SELECT ai, code AS from_code, lead(code) OVER in_order AS to_code,
           lead(action_date) OVER in_order - action_date AS gap
    FROM {{distinct_air_actions}} WINDOW in_order AS (PARTITION BY ai ORDER BY action_date, code)
)
SELECT from_code, to_code, count(*) AS transitions, count(DISTINCT ai) AS facilities,
       count(*) / sum(count(*)) OVER (PARTITION BY from_code) AS share, avg(gap) AS mean_days
FROM moves GROUP BY from_code, to_code
