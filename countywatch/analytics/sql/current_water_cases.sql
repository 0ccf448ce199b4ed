SELECT water_feed.*, county_key, action_date AS issued, counted_date AS closed
FROM water_feed JOIN {{pooled_records}} USING (record_id)
WHERE source = 'water' AND case_no IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY case_no)
