WITH listed AS (
    SELECT (row_number() OVER (ORDER BY county NULLS LAST, year, average_wage))::INT AS position, *
    FROM {{refresh_overview}} QUALIFY position <= 10000
)
SELECT *, (count(*) OVER ())::INT AS item_count FROM listed
