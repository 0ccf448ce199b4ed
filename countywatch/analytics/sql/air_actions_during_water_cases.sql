SELECT enforcement_action_no, ai_id, issued, closed, count(ai) AS air_actions,
       min(action_date) AS first_action, max(action_date) AS last_action
FROM {{current_water_cases}} LEFT JOIN {{distinct_air_actions}}
    ON ai = ai_id AND action_date BETWEEN issued AND coalesce(closed, DATE '9999-12-31')
WHERE ai_id IS NOT NULL AND issued IS NOT NULL GROUP BY ALL
