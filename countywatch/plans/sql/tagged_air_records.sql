SELECT 'air' AS source, record_id, ai AS facility_id, action_description AS action FROM air_feed
