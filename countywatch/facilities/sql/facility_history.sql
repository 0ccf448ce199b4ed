WITH described AS (
    SELECT ai, record_id, fetched_at::DATE AS day, trim(lower(facility_name), $white_space) AS name,
           trim(lower(addressinfo), $white_space) AS address
    FROM air_feed WHERE ai IS NOT NULL AND name <> '' AND address <> ''
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY ai ORDER BY record_id)
              - row_number() OVER (PARTITION BY ai, name, address ORDER BY record_id) AS island
    FROM described
),
runs AS (
    SELECT ai, name, address, min(record_id) AS first_id, arg_min(day, record_id) AS valid_from,
           count(*) AS records
    FROM islands GROUP BY ai, name, address, island
)
SELECT ai, (row_number() OVER in_order)::INT AS version, name, address, valid_from,
       lead(valid_from) OVER in_order AS valid_to, records
FROM runs WINDOW in_order AS (PARTITION BY ai ORDER BY first_id)
