SELECT facility_id AS ai, action[1:2] AS code, action_date,
       first(county_key ORDER BY record_id) AS county, min(fetch_day) AS arrived
FROM {{pooled_records}}
WHERE source = 'air' AND facility_id IS NOT NULL AND action IS NOT NULL AND action_date IS NOT NULL
GROUP BY ALL
