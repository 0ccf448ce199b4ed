WITH listed AS (
    SELECT (row_number() OVER (ORDER BY county, year, average_wage))::INT AS position, *
    FROM {{refresh_overview}} WHERE county ILIKE '%o%e%' QUALIFY position <= 1000
)
SELECT *, (count(*) OVER ())::INT AS item_count FROM listed
