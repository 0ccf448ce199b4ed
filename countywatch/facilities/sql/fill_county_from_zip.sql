WITH winners AS (
    SELECT zip, county_key AS winner, count(*) AS won,
           count(*) / sum(count(*)) OVER (PARTITION BY zip) AS share
    FROM {{pooled_records}} WHERE county_key IS NOT NULL GROUP BY zip, county_key
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, county_key) = 1
)
SELECT source, record_id, zip, winner AS county, coalesce(won, 0) AS votes, share
FROM {{pooled_records}} LEFT JOIN winners USING (zip) WHERE county_key IS NULL
