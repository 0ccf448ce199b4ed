-- The id behind each loose key, 'before' and 'after' the dimension is extended.
WITH keyed AS (
    SELECT *, trim(replace(replace(lower(county_name), 'county', ''), 'city', ''), $white_space) AS key
    FROM {{build_counties}}
)
SELECT 'before' AS stage, key, max(county_id) AS county_id FROM keyed WHERE NOT is_new GROUP BY key
UNION ALL
SELECT 'after', key, max(county_id) FROM keyed GROUP BY key
