WITH delivered AS (
    SELECT coalesce(ai, 'nan') || ' - ' || coalesce(facility_name, 'nan') AS ai_combined,
           documents.url AS url, count(*) AS records, min(fetched_at)::DATE AS first_fetched
    FROM air_feed WHERE documents.url <> '' GROUP BY ALL
),
kept AS (
    SELECT ai_combined, documents[10:-3] AS url, true AS found
    FROM stored_air WHERE documents LIKE '{''url'': ''_%''}'
)
SELECT ai_combined, url, coalesce(records, 0) AS feed_records, first_fetched,
       coalesce(found, false) AS is_stored
FROM delivered FULL JOIN kept USING (ai_combined, url)
