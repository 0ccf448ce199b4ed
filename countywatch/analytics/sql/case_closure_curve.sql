WITH ages AS (
    SELECT program, coalesce(closed <= today, false) AS closes,
           (CASE WHEN closed <= today THEN closed ELSE today END - issued)::INT AS age
    FROM {{current_water_cases}}, (SELECT max(fetched_at)::DATE AS today FROM water_feed)
    WHERE issued <= today AND issued <= coalesce(closed, issued)
),
steps AS (
    SELECT program, age AS days,
           (SELECT count(*) FROM ages AS other
            WHERE other.program IS NOT DISTINCT FROM ages.program AND other.age >= ages.age) AS at_risk,
           count(*) AS closures
    FROM ages WHERE closes GROUP BY program, age
)
SELECT *, product(1 - closures / at_risk) OVER (PARTITION BY program ORDER BY days) AS still_open
FROM steps
