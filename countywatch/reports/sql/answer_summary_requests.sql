WITH counts AS (
    SELECT county, year, source, count(*) AS total FROM {{stored_enforcements}}
    WHERE county IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY county, year))::INT AS position,
       county, year, sum(total)::INT AS total_enforcements, min(source) AS source
FROM {{valid_requests}}, counts
WHERE report = 'enforcements' AND (pattern IS NULL OR lower(county) LIKE pattern ESCAPE '\')
  AND (year_filter IS NULL OR year = year_filter)
  AND (source_filter IS NULL OR source = source_filter)
GROUP BY request_id, row_limit, county, year QUALIFY position <= row_limit
