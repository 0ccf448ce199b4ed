SELECT city, count(*) AS facilities FROM stored_air WHERE action_description LIKE 'FA%' GROUP BY city
