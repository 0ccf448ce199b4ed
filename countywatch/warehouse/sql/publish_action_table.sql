SELECT source, record_id, facility_id, action, case_no, action_date, county_key AS county,
       year(action_date)::INT AS year
FROM {{pooled_records}}
WHERE facility_id IS NOT NULL AND action IS NOT NULL AND action_date IS NOT NULL
QUALIFY record_id = min(record_id) OVER (PARTITION BY source, facility_id, action, case_no, action_date)
