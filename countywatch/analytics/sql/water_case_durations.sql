WITH timed AS (
    SELECT *, CASE WHEN closed >= issued THEN closed - issued END AS duration
    FROM {{current_water_cases}}
)
SELECT program, enforcement_action, count(*) AS cases, count(*) - count(closed) AS open_cases,
       count(duration) AS timed_cases, avg(duration) AS mean_days,
       quantile_cont(duration, 0.5) AS median_days, quantile_cont(duration, 0.9) AS p90_days,
       max(duration)::INT AS max_days
FROM timed GROUP BY ALL
