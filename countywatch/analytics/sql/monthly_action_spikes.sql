WITH monthly AS (
    SELECT county, date_trunc('month', action_date)::DATE AS month, count(*) AS actions
    FROM {{distinct_air_actions}} WHERE county IS NOT NULL GROUP BY ALL
),
baselines AS (
    SELECT this.*, coalesce(earlier.actions, 0) AS usual
    FROM monthly AS this CROSS JOIN range(1, 13) AS steps(back)
    LEFT JOIN monthly AS earlier
        ON earlier.county = this.county AND earlier.month = this.month - to_months(back::INT)
)
SELECT county, month, actions, avg(usual) AS baseline_mean, stddev_pop(usual) AS baseline_sd
FROM baselines WHERE actions >= 5 GROUP BY county, month, actions
HAVING sum(actions - usual) > 0 AND sum(actions - usual) * sum(actions - usual)
    > 9 * (12 * sum(usual * usual) - sum(usual) * sum(usual))
