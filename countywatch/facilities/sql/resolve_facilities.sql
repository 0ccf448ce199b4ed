WITH RECURSIVE visits AS (
    SELECT DISTINCT facility_id, zip, nullif(trim(lower(address), $white_space), '') AS street
    FROM {{pooled_records}} WHERE facility_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.facility_id AS one, b.facility_id AS other
    FROM visits AS a JOIN visits AS b USING (zip, street)
),
reached AS (
    SELECT facility_id, facility_id AS member FROM visits
    UNION
    SELECT facility_id, other FROM reached JOIN links ON member = one
)
SELECT facility_id, min(member) AS entity_id, count(*) AS entity_size FROM reached GROUP BY ALL
