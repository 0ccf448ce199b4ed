PIVOT (
    SELECT record_id, 'city_state_zip_' || generate_subscripts(parts, 1) AS name, unnest(parts) AS part
    FROM (SELECT record_id, coalesce(string_split(city_state_zip, ','), [NULL]) AS parts FROM water_feed)
)
ON name IN (
    SELECT 'city_state_zip_' || unnest(generate_series(1, greatest(3, width)))
    FROM (SELECT max(len(string_split(city_state_zip, ','))) AS width FROM water_feed)
)
USING any_value(part)
GROUP BY record_id
