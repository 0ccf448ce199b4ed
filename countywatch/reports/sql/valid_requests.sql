SELECT DISTINCT request_id, report, '%' || lower(nullif(county_text, '')) || '%' AS pattern,
       year_filter, lower(nullif(source_filter, '')) AS source_filter,
       coalesce(row_limit, 1000) AS row_limit
FROM report_requests
WHERE coalesce(year_filter, 1900) BETWEEN 1900 AND 2100 AND coalesce(row_limit, 1) BETWEEN 1 AND 10000
