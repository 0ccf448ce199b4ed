SELECT request_id, county, year, wage_for_county,
       count(year) OVER (PARTITION BY request_id) AS matches
FROM {{valid_requests}} LEFT JOIN {{stored_wages}}
    ON (pattern IS NULL OR lower(county) LIKE pattern ESCAPE '\')
   AND (year_filter IS NULL OR year = year_filter)
WHERE report = 'wages'
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY county NULLS LAST, year, wage_for_county) = 1
