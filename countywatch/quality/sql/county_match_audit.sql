WITH spellings AS (
    SELECT source, county, count(*) AS records,
           trim(replace(lower(county), 'county', ''), $white_space) AS strictly,
           trim(replace(replace(lower(county), 'county', ''), 'city', ''), $white_space) AS loosely
    FROM {{pooled_records}} WHERE county IS NOT NULL GROUP BY source, county
)
SELECT source, county, records,
       (SELECT max(county_id) FROM {{keyed_counties}} WHERE loose_key = loosely) AS loose_id,
       (SELECT max(county_id) FROM {{keyed_counties}} WHERE strict_key = strictly) AS strict_id,
       (SELECT max(county_id) FROM {{keyed_counties}} WHERE loose_key = county) AS raw_id,
       (SELECT count(*) FROM {{keyed_counties}} WHERE loose_key = loosely) AS loose_candidates
FROM spellings
