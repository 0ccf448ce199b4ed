WITH split AS (SELECT record_id, string_split(city_state_zip, ',') AS parts FROM air_feed),
sized AS (SELECT *, greatest(max(len(parts)) OVER (), 3)::INT AS width FROM split)
SELECT record_id, parts[1] AS city, parts[2] AS state, parts[3] AS zip,
       list_transform(range(4, width + 1), lambda number: parts[number]) AS extra_parts, width
FROM sized
