WITH answers AS (
    SELECT request_id,
           list({'county': county, 'year': year, 'total_enforcements': total_enforcements,
                 'average_wage': average_wage} ORDER BY county NULLS LAST, year, average_wage) AS found
    FROM {{valid_requests}}, {{refresh_overview}}
    WHERE report = 'overview' AND (pattern IS NULL OR lower(county) LIKE pattern ESCAPE '\')
      AND (year_filter IS NULL OR year = year_filter)
    GROUP BY request_id
)
SELECT request_id, coalesce(found[1:row_limit], []) AS items, len(items)::INT AS item_count
FROM {{valid_requests}} LEFT JOIN answers USING (request_id) WHERE report = 'overview'
