SELECT source,
       CASE WHEN county_id IS NULL THEN 'no_county' WHEN county IS NULL THEN 'unknown_county'
            WHEN date_text IS NULL THEN 'no_date' WHEN year IS NULL THEN 'unreadable_date'
            ELSE 'counted' END AS fate,
       count(*) AS stored_rows
FROM {{stored_enforcements}} GROUP BY ALL
