WITH marked AS (
    SELECT *, coalesce(action_date - lag(action_date) OVER in_order > 180, true) AS opens
    FROM {{distinct_air_actions}} WINDOW in_order AS (PARTITION BY ai ORDER BY action_date, code)
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY ai ORDER BY action_date, code))::INT AS episode
    FROM marked
)
SELECT ai, episode, min(action_date) AS start_date, max(action_date) AS end_date,
       first(code ORDER BY action_date, code) AS first_code,
       last(code ORDER BY action_date, code) AS last_code,
       count(*) AS actions, bool_or(code = 'RF') AS referred
FROM numbered GROUP BY ai, episode
